"""Hand-traced grading, schedule and data-quality cases."""

import math

from pyspark.sql import functions as F

from gaugeline.functions.columns import format_local_time, ms_of_day
from gaugeline.operators import grading as gr
from gaugeline.plans.readings import graded_by_schedule, scheduled_packets
from tests.builders import changes, packets


def _grade(spark, values, expr):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v float")
    return [r.level for r in df.select("i", expr(F.col("v")).alias("level")).orderBy("i").collect()]


def lit(x):
    return F.lit(x).cast("double")


def test_outer_bands(spark):
    vals = [31, 30, 25, 20, 15, 10, -25, math.nan]
    got = _grade(spark, vals, lambda v: gr.outer_bands(v, lit(30), lit(-30), lit(20), lit(-20), lit(10), lit(-10)))
    assert got == [1, 0, 2, 0, 3, 0, 2, 0]


def test_outer_bands_closed_option(spark):
    got = _grade(spark, [30, 20], lambda v: gr.outer_bands(v, lit(30), lit(-30), lit(20), lit(-20), lit(10), lit(-10),
                                                          closed=True))
    assert got == [1, 2]


def test_inner_bands(spark):
    got = _grade(spark, [60, 50, 30, 10, 1, 150],
                 lambda v: gr.inner_bands(v, lit(100), lit(50), lit(50), lit(20), lit(20), lit(5)))
    assert got == [1, 0, 2, 3, 0, 0]


def test_upper_only(spark):
    assert _grade(spark, [0.5, 1, 2.5, 3], lambda v: gr.upper_only(v, lit(1), lit(2), lit(3))) == [1, 2, 3, 0]


def test_null_threshold_compares_false(spark):
    got = _grade(spark, [100], lambda v: gr.outer_bands(v, F.lit(None).cast("double"), lit(-30), lit(20), lit(-20),
                                                        lit(10), lit(-10)))
    assert got == [0]


def test_schedule_miss_leaves_rest_of_packet_ungraded(spark):
    midnight = 20_514 * 86_400_000 - 8 * 3_600_000  # 2026-03-02 00:00 local time (UTC+8)
    rule = {"statics": [{"alarmFirstLevelUp": 100, "alarmFirstLevelDown": 0, "alarmSecondLevelUp": 90,
                         "alarmSecondLevelDown": 10, "alarmThirdLevelUp": 80, "alarmThirdLevelDown": 20,
                         "staTime": 1000, "endTime": 2000}]}
    c = changes(spark, [(1, "W1", "water", "added", rule, 0)])
    entries = [(midnight + 1500, 5, [500.0]), (midnight + 2000, 5, [500.0]), (midnight + 1600, 5, [500.0])]
    p = packets(spark, [("W1", "tlm.water.net", 0, midnight + 5000, midnight + 3000, entries, "PV")])
    r = graded_by_schedule(scheduled_packets(p, c), "outer", ["sensor_id", "topic", "kafka_partition",
                                                               "kafka_offset"]).orderBy("pos").collect()
    assert [(x.graded, x.level) for x in r] == [(True, 1), (False, 5), (False, 5)]


def test_local_time_helpers(spark):
    df = spark.createDataFrame([(1528072822950,)], "t bigint")
    row = df.select(format_local_time("t").alias("s"), ms_of_day("t").alias("d")).first()
    assert row.s == "2018-06-04 08:40:22:950"
    assert row.d == ((8 * 3600 + 40 * 60 + 22) * 1000 + 950)


def _catalog(spark, freq, rng="0,1000"):
    desc = '[{"bridgeid":"B1","equipmentname":"E","monitoringcode":"M","range":"%s","frequency":"%s"}]' % (rng, freq)
    return spark.createDataFrame([("LOC-S1", desc, 0)], "location string, descriptors string, updated_ms bigint")

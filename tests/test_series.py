"""Series divided into slices: the same rows as plain passes over each series, in several tasks, NaN included."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import sequential as seq, series as divided
from gaugeline.operators.series import SLICE, slice_of, with_earlier
from gaugeline.plans import bridge, domains, incidents, water
from tests.builders import changes, packets

NAN = float("nan")


def series(prefix, topic, choices, seed, count=500):
    """Made-up packets of one busy and two quiet sensors, with pauses, empty readings and replays."""
    rng, rows, t = random.Random(seed), [], 0
    for k in range(count):
        entries = []
        for _ in range(rng.randint(0, 3)):
            t += rng.choice([100, 400, 900])
            entries.append((t, 0, [rng.choice(choices), 7.0] if rng.random() < 0.95 else []))
        sensor = f"{prefix}{rng.choice([1, 1, 1, 1, 2, 3])}"
        rows.append((sensor, topic, k, 1_000_000 + 500 * k + (90_000 if k > 300 else 0), t + 50, entries, "PV"))
    return rows


def in_order(rows):
    """Readings of each sensor as (offset, position, time, level, values), in arrival order."""
    out = {}
    for sensor, _, offset, _, _, entries, _ in sorted(rows, key=lambda r: (r[3], r[2])):
        out.setdefault(sensor, []).extend((offset, i, *e) for i, e in enumerate(entries) if e[2])
    return out


def known(rows):
    """Comparable rows: NaN equals NaN."""
    return sorted(repr(tuple([float(x) for x in v] if isinstance(v, list) else v for v in r)) for r in rows)


def tasks(df, sensor):
    return df.filter(F.col("sensor_id") == sensor).select(F.spark_partition_id()).distinct().count()


@pytest.fixture
def all_partitions(spark):
    """Keeps small partitions apart, as on a cluster with large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_earlier_rows_cross_empty_slices(spark):
    rows = [("a", t, v) for t, v in [(1, 1), (2, None), (3, 2), (30, None), (50, 3), (51, 4), (90, None), (91, 5)]]
    df = spark.createDataFrame(rows, "k string, t long, v int").select("*", slice_of("t", 10))
    got = with_earlier(df, "k", ["t"], F.col("v"), F.col("v").isNotNull(), 2, "before", first="first").orderBy("t").collect()
    assert [r.before for r in got] == [[], [1], [1], [1, 2], [1, 2], [2, 3], [3, 4], [3, 4]]
    assert {r["first"] for r in got} == {1} and SLICE in df.columns


@pytest.mark.parametrize("slice_ms", [3_000, 10 ** 12])
def test_last_good_despiking_equals_one_pass(spark, all_partitions, slice_ms):
    rows = series("L", "tlm.bridge.a", [1.0, 5.0, 9.0, 14.0, 22.0, 60.0, 61.0, -40.0, NAN], 5)
    doc = {"dynamic": True, "burrMin": -10, "burrMax": 10, "zero": 0, "alarmConfigs": []}
    free = {"dynamic": True, "burrMin": None, "burrMax": 10, "zero": 0, "alarmConfigs": []}
    c = changes(spark, [(i, f"legacy-L{i}", "legacy", "added", free if i == 3 else doc, 0) for i in (1, 2, 3)])
    found = seq.despike_last_good(domains.legacy_readings(packets(spark, rows + rows[::9]), c, slice_ms))
    expected = []
    for sensor, readings in in_order(rows).items():
        band = lambda x: -10 < x < 10
        ref, suspect = readings[0], False
        for r in readings:
            v, shown, again = r[4][0], r, False
            if sensor != "L3" and band(v):
                ref = r
            elif sensor != "L3":
                passed = band(v - ref[4][0])
                if passed:
                    ref, suspect = r, False
                elif not suspect:
                    shown, again, suspect = ref, True, True
            expected.append((sensor, r[0], r[1], *shown[2:], again))
    got = [(r.sensor_id, r.kafka_offset, r.pos, r.out_time, r.out_level, r.out_values, r.repeated_ref) for r in found.collect()]
    assert known(got) == known(expected)


@pytest.mark.parametrize("slice_ms", [3_000, 10 ** 12])
def test_three_point_test_equals_one_pass(spark, all_partitions, slice_ms):
    rows = series("W", "tlm.water.net", [10.0, 11.0, 12.0, 30.0, 45.0, 2000.0, NAN], 7)
    doc = {"sensorRangeValue": {"burrMin": -5, "burrMax": 5, "sensorRangeMin": -1000, "sensorRangeMax": 1000}}
    c = changes(spark, [(i, f"W{i}", "water", "added", doc, 0) for i in (1, 2)])
    found = water.despike(packets(spark, rows + rows[::9]), c, slice_ms)
    expected = []
    for sensor, readings in in_order(rows).items():
        before = []
        for r in readings:
            if sensor == "W3":
                expected.append((sensor, r[0], r[1], 0, r[2], r[4]))
                continue
            if r[4][0] > 1000:
                continue
            if len(before) > 2:
                (a, _, _), (b, time, values), (x, _, _) = before[-3:]
                case = (1 if abs(b - a) <= 5 else 2 if abs(x - a) <= 5 else 3 if abs(x - b) <= 5 else 4 if (b - a) * (x - b) >= 0 else 5)
                shown = {2: (r[2], [(a + x) / 2]), 5: (r[2], [a])}.get(case, (time, values))
                expected.append((sensor, r[0], r[1], case, *shown))
            before.append((r[4][0], r[2], r[4]))
    got = [(r.sensor_id, r.kafka_offset, r.pos, r.case, r.out_time, r.out_values) for r in found.collect()]
    assert known(got) == known(expected)
    if slice_ms < 10 ** 12:
        assert tasks(found, "W1") > 1


def test_spike_holds_keep_nan(spark):
    rows = [("S1", "tlm.bridge.a", k, 1_000_000 + k, 3000 * k + 50, [(3000 * k, 0, [v])], "PV") for k, v in enumerate([1.0, NAN, 50.0, 2.0, 3.0])]
    c = changes(spark, [(1, "S2", "bridge", "added", {"bridge_dynamic": {"burrMin": -10, "burrMax": 10, "zero": 0}}, 0)])
    for found in (bridge.despike(packets(spark, rows), c), bridge.marked_alarms(packets(spark, rows), c)):
        values = {r.kafka_offset: r.value for r in found.collect()}
        assert math.isnan(values[1]) and values[2] == 50


SORTING = {
    "incidents": lambda p, c: incidents.incidents(domains.alarm_outputs_of(p, c)),
    "alarms": domains.alarm_outputs_of,
}


@pytest.mark.parametrize("name", SORTING)
def test_partitions_grow_with_readings(spark, monkeypatch, capsys, name):
    """Steps that sort readings ask for partitions by number, so that they are not merged by their size in the shuffle."""
    monkeypatch.setattr(divided, "TASK_READINGS", 50)
    rows = series("B", "tlm.bridge.a", [1.0], 11) + series("W", "tlm.water.net", [1.0], 12)
    SORTING[name](packets(spark, rows), changes(spark, [(1, "B1", "bridge", "added", None, 0)])).explain()
    asked = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]
    assert {math.ceil(sum(max(len(r[5]), 1) for r in part) / 50) for part in (rows[:500], rows[500:])} <= set(asked)


def test_last_eligible_readings_go_on(spark):
    """Of made-up water readings the newest three of each sensor stay, old ones where a batch has fewer."""
    doc = {"sensorRangeValue": {"burrMin": -5, "burrMax": 5, "sensorRangeMin": -1000, "sensorRangeMax": 1000}}
    c = changes(spark, [(i, f"W{i}", "water", "added", doc, 0) for i in (1, 2, 3)])
    last = spark.createDataFrame([], "sensor_id string, last array<struct<v:float,time:bigint,level:int,values:array<float>>>")
    for first, found in ((0, {"W1": [2, 3, 4], "W2": [0]}), (10, {"W1": [3, 4, 10], "W2": [0, 10, 11], "W3": [12, 13, 14]})):
        values = {"W1": range(5), "W2": [0]} if first == 0 else {"W1": [10, 5000], "W2": [10, 11], "W3": [11, 12, 13, 14]}
        rows = [(s, "tlm.water.net", first + k, first + k, 0, [(0, 0, [v])], "PV") for s, vs in values.items() for k, v in enumerate(vs)]
        last = water.last_eligible(water.water_readings(packets(spark, rows), c, dedup=False), last)
        assert {r.sensor_id: [x.v for x in r.last] for r in last.collect()} == found

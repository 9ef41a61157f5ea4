"""Hand-traced cases of the per-sensor sequential operators and the water three-point test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from gaugeline.plans import bridge, water
from gaugeline.plans.domains import legacy_readings
from gaugeline.operators import sequential as seq
from tests.builders import changes, one_per_packet, packets

BAND = {"bridge_dynamic": {"burrMin": -10, "burrMax": 10, "zero": 0}}


def _despike(spark, pairs, **options):
    p = packets(spark, one_per_packet("S1", "tlm.bridge.a", pairs))
    c = changes(spark, [(1, "S1", "bridge", "added", BAND, 0)])
    rows = bridge.despike(p, c, **options).orderBy("emit_seq", "time").collect()
    return [(r.time, round(r.value, 4)) for r in rows]


def test_hold_repair(spark):
    pairs = [(0, 1), (500, 50), (1000, 2), (1500, 60), (2500, 3), (3000, 4), (3500, 5)]
    assert _despike(spark, pairs) == [(0, 1), (500, 0), (1000, 2), (1500, 2), (2500, 3), (3500, 5)]


def test_hold_release(spark):
    assert _despike(spark, [(0, 50), (1000, 55), (2001, 60), (2500, 1)]) == [(0, 50), (1000, 55), (2500, 1)]


def test_hold_low_side_uses_split_bounds(spark):
    # The repair test takes its upper bound from the last held value and its lower bound from the closer.
    assert _despike(spark, [(0, -50), (1000, -55), (2001, 1)]) == [(0, 0), (1000, 0)]


def test_hold_low_side_both_bounds_option(spark):
    assert _despike(spark, [(0, -50), (1000, -55), (2001, 1)], both_bounds_on_last=True) == [(0, -50), (1000, -55)]


def test_hold_reprocess_closer_option(spark):
    pairs = [(0, 1), (500, 50), (1000, 2), (1500, 60), (2500, 3), (3000, 4), (3500, 5)]
    got = _despike(spark, pairs, reprocess_closer=True)
    assert (3000, 4) in got and len(got) == 7


def test_hold_unconfigured_passes(spark):
    p = packets(spark, one_per_packet("S2", "tlm.bridge.a", [(0, 500), (10, -500)]))
    c = changes(spark, [(1, "S1", "bridge", "added", BAND, 0)])
    assert [r.value for r in bridge.despike(p, c).orderBy("time").collect()] == [500, -500]


def _water(spark, pairs, packets_of=None):
    doc = {"sensorRangeValue": {"burrMin": -5, "burrMax": 5, "sensorRangeMin": -1000, "sensorRangeMax": 1000}}
    c = changes(spark, [(1, "W1", "water", "added", doc, 0)])
    if packets_of is None:
        p = packets(spark, one_per_packet("W1", "tlm.water.net", pairs))
    else:
        rows, i = [], 0
        for k, chunk in enumerate(packets_of):
            rows.append(("W1", "tlm.water.net", k, 1_000_000 + k, 0, [(t, 0, [v]) for t, v in chunk], "PV"))
        p = packets(spark, rows)
    d = water.three_point(water.water_readings(p, c))
    return d, d.filter("case is not null")


def _run_alarms(d, kind, run_length=5):
    return water.alarms(water.graded_steps(d, run_length)).filter(F.col("kind") == kind)


def test_three_point_spike(spark):
    _, d = _water(spark, [(i, v) for i, v in enumerate([10, 11, 30, 12, 13, 14, 15])])
    got = [(r.out_time, round(r.out_values[0], 3)) for r in d.orderBy("ingest_ms").collect()]
    assert got == [(1, 11), (4, 11.5), (3, 12), (4, 13)]


def test_three_point_zigzag(spark):
    _, d = _water(spark, [(i, v) for i, v in enumerate([0, 30, 10, 10])])
    assert [(r.case, r.out_time, r.out_values[0]) for r in d.collect()] == [(5, 3, 0)]


def test_trend_alarm_within_packet(spark):
    r, d = _water(spark, None, [[(i, 10 * i) for i in range(8)]])
    alarms = _run_alarms(r, "trend").collect()
    assert [(a.pos, a.trigger_pos, a.time, a.values[0]) for a in alarms] == [(5, 7, 5, 50)]
    assert sorted((x.out_time, x.out_values[0]) for x in d.collect()) == [(i, 10 * i) for i in range(1, 6)]


def test_trend_alarm_needs_one_packet(spark):
    r, d = _water(spark, None, [[(i, 10 * i) for i in range(4)], [(i, 10 * i) for i in range(4, 8)]])
    assert _run_alarms(r, "trend").count() == 0


def test_step_alarm_never_fires_but_fires_at_run_length_one(spark):
    r, d = _water(spark, None, [[(i, v) for i, v in enumerate([0, 20, 40, 41, 42, 60, 61, 62])]])
    assert _run_alarms(r, "step").count() == 0
    steps = d.filter("case = 3").filter("pos >= 2").count()
    assert _run_alarms(r, "step", 1).count() == steps


def _last_good(spark, values):
    p = packets(spark, one_per_packet("L1", "tlm.bridge.a", list(enumerate(values))))
    doc = {"dynamic": True, "burrMin": -10, "burrMax": 10, "zero": 0, "alarmConfigs": []}
    c = changes(spark, [(1, "legacy-L1", "legacy", "added", doc, 0)])
    r = legacy_readings(p, c)
    out = seq.despike_last_good(r).orderBy("kafka_offset").collect()
    return [(x.out_time, x.out_values[0]) for x in out]


def test_last_good(spark):
    assert _last_good(spark, [1, 50, 60, 2, 70]) == [(0, 1), (0, 1), (2, 60), (3, 2), (4, 70)]


def test_last_good_drift(spark):
    assert _last_good(spark, [8, 15, 22]) == [(0, 8), (1, 15), (2, 22)]


def test_throttle(spark):
    rows = [("S", "t", 0, i, 0, rt, t, 1.0, 1, i) for i, (t, rt) in
            enumerate([(0, 100), (5000, 5100), (9950, 10050), (19950, 19950), (21000, 21100)])]
    df = spark.createDataFrame(rows, "sensor_id string, topic string, kafka_partition int, kafka_offset bigint, "
                                     "pos int, rtime bigint, time bigint, value float, level int, ingest_ms bigint")
    got = seq.throttle_alarms(df, ["ingest_ms", "pos"]).orderBy("time").collect()
    assert [r.time for r in got] == [0, 9950, 21000]


def test_throttle_keeps_sensors_apart(spark):
    rows = [(s, "t", 0, i, 0, 100 * i, 100 * i, 1.0, 1, i) for s in ("A", "B") for i in range(5)]
    df = spark.createDataFrame(rows, "sensor_id string, topic string, kafka_partition int, kafka_offset bigint, "
                                     "pos int, rtime bigint, time bigint, value float, level int, ingest_ms bigint")
    got = seq.throttle_alarms(df, ["ingest_ms", "pos"])
    assert sorted((r.sensor_id, r.time) for r in got.collect()) == [("A", 0), ("B", 0)]
    assert got.filter(F.col("sensor_id") == "A").count() == 1


def test_divided_series_equal_one_pass(spark):
    """A random series with spikes, stalled clocks and replays gives the same rows however often it is divided."""
    rng = random.Random(3)
    rows, t = [], 0
    for k in range(600):
        entries = []
        for _ in range(rng.randint(0, 3)):
            t += rng.choice([-300, 0, 400, 900, 2500])
            entries.append((t, 0, [rng.choice([1, 2, 3, 4, 30, -30])] if rng.random() < 0.95 else []))
        rows.append(("S1" if k % 3 else "S2", "tlm.bridge.a", k, 1_000_000 + 500 * k, t + 50, entries, "PV"))
    doc = {"bridge_dynamic": {"burrMin": -10, "burrMax": 10, "zero": 0}, "bridge_fixation": {}}
    p, c = packets(spark, rows + rows[::7]), changes(spark, [(1, "S1", "bridge", "added", doc, 0)])
    columns = [x for x in bridge.despike(p, c).columns if x != "emit_seq"]
    whole = bridge.despike(p, c, slice_ms=10 ** 12)
    divided = bridge.despike(p, c, slice_ms=5_000)
    assert sorted(whole.select(columns).collect()) == sorted(divided.select(columns).collect())
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert divided.filter("sensor_id = 'S1'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(coalesce)

    r = whole.select(*bridge.KEY, "pos", "ingest_ms", F.col("emit_rtime").alias("rtime"), "time", (F.col("value") > 2).alias("alarm"))
    expected, nxt = [], {}
    for x in sorted(r.collect(), key=lambda x: (x.ingest_ms, x.pos)):
        if x.alarm and x.rtime > nxt.get(x.sensor_id, -10 ** 9):
            nxt[x.sensor_id] = x.time + seq.ALARM_SPACING_MS
            expected.append((x.kafka_offset, x.pos))
    for slice_ms in (7_000, 10 ** 12):
        marked = seq.throttle_alarms(r, bridge.ARRIVAL, mark="alarm", slice_ms=slice_ms)
        assert marked.count() == r.count()
        assert sorted((x.kafka_offset, x.pos) for x in marked.filter("alarm").collect()) == sorted(expected)


def test_holds_cross_batches():
    """Made-up readings of two sensors in batches of three rows: an open hold goes on with the next batch."""
    names = dict(zip(seq.HOLD_INPUT, ["S", "t", 0, 0, 0, 0, 0, 0, 0, 1.0, -10.0, 10.0, None]))
    types = {"sensor_id": pa.string(), "topic": pa.string(), "channels": pa.string(), "v": pa.float32(), "burr_min": pa.float64(), "burr_max": pa.float64()}
    schema = pa.schema([(c, types.get(c, pa.int64())) for c in names])
    values = [(0, 1.0), (1, 50.0), (900, 3.0), (1800, 60.0), (2500, 4.0), (2600, 5.0)]
    rows = [names | {"sensor_id": s, "time": t, "kafka_offset": k, "v": v} for s in "AB" for k, (t, v) in enumerate(values)]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 3], schema) for i in range(0, len(rows), 3)]
    found = [(r["sensor_id"], r["time"], r["value"], r["repaired"], r["emit_offset"]) for b in seq.hold_despike(batches) for r in b.to_pylist()]
    one = [(0, 1.0, False, 0), (1, 0.0, False, 4), (900, 3.0, False, 4), (1800, 3.0, False, 4), (2600, 5.0, False, 5)]
    assert [f[:2] for f in found] == [(s, x[0]) for s in "AB" for x in one]
    assert [f[4] for f in found] == [x[3] for x in one] * 2

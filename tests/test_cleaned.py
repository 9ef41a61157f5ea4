"""Cleaned readings of all domains, their rollups, incidents and alarm coverage, against plain versions."""

import math
import random

from gaugeline.plans import cleaned, incidents
from tests.builders import changes, packets

LIMITS = {f"alarm{n}Level{side}": v for n, side, v in [("First", "Up", 30), ("First", "Down", -30), ("Second", "Up", 20), ("Second", "Down", -20),
                                                       ("Third", "Up", 10), ("Third", "Down", -10)]}
NAN = float("nan")


def test_incidents_equal_a_plain_pass(spark):
    rng = random.Random(3)
    rows = [("water", f"s{rng.choice([1, 1, 1, 2])}", rng.randrange(3000), rng.choice(["range", "trend"]), rng.randint(1, 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "domain string, sensor_id string, time long, kind string, level int")
    want = []
    for sensor in ("s1", "s2"):
        run = []
        for r in [*sorted((r for r in rows if r[1] == sensor), key=lambda r: r[2]), None]:
            if run and (r is None or r[2] - run[-1][2] > 20):
                want.append(("water", sensor, run[0][2], run[-1][2], len(run), sorted({x[3] for x in run}), sorted({x[4] for x in run})))
                run = []
            run.append(r)
    for slice_ms in (50, 100_000):
        got = incidents.incidents(df, gap_ms=20, slice_ms=slice_ms)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert incidents.incidents(df.limit(0)).count() == 0


def test_coverage_tells_muted_from_unconfigured(spark):
    p = packets(spark, [
        ("b", "tlm.bridge.x", 0, 10, 5, [], "PV"), ("b", "tlm.bridge.x", 0, 10, 5, [], "PV"),  # before its configuration, and a replay
        ("b", "tlm.bridge.x", 1, 30, 5, [], "PV"), ("b", "tlm.bridge.x", 2, 30, 5, [], "RMS"), ("b", "tlm.bridge.x", 3, 50, 5, [], "PV"),
        ("g", "tlm.gas", 4, 30, 5, [], "PV"), ("h", "tlm.heat", 5, 30, 5, [], "PV")])
    c = changes(spark, [(1, "b", "bridge", "added", {"bridge_dynamic": LIMITS}, 20), (2, "status-1", "bridge", "added", {"status": [{"b": "9"}]}, 40),
                        (3, "g", "gas", "added", {"gas_fixation": {}}, 20), (4, "h", "bridge", "added", {"bridge_dynamic": LIMITS}, 20)])
    got = {r.sensor_id: tuple(r)[2:] for r in incidents.coverage(p, c).collect()}
    assert got == {"b": (3, 1, 1, 1, 50), "g": (1, 0, 0, 1, None), "h": (1, 0, 1, 0, 30)}


def test_cleaned_readings_of_every_domain(spark):
    at = 1_000_000
    rows = [("b", "tlm.bridge.x", k, at + k, at + k, [(at + 1000 * k, 0, v)], "PV")
            for k, v in enumerate([[1.0, NAN, 7.5], [50.0, 8.0], [2.0], [3.0]])]
    rows += [("b", "tlm.bridge.x", 9, at + 9, at, [(at, 2, []), (at + 1, 1, [5.0])], "RMS"),
             ("g", "tlm.gas", 1, at, at, [(at, 0, [25.0, 1.0])], "PV"), ("m", "tlm.gas", 2, at, at, [(at, 0, [25.0])], "PV"),
             ("w", "tlm.water", 1, at, at, [(at, 3, [4.0]), (at, 0, [])], "PV"), ("d", "tlm.drain", 1, at, at, [(at + 5, 0, [1.0])], "PV")]
    p = packets(spark, rows)
    c = changes(spark, [(1, "b", "bridge", "added", {"bridge_dynamic": {"burrMin": -10, "burrMax": 10, "zero": 1}}, 0),
                        (2, "g", "gas", "added", {"gas_fixation": LIMITS}, 0), (3, "status-1", "gas", "added", {"status": [{"m": "9"}]}, 0)])
    got = {(r.out_topic, r.kafka_offset, r.pos): (r.level, repr(r["values"])) for r in cleaned.processed(p, c).collect()}
    assert got[("tlm.bridge.x-PRO", 0, 0)] == (0, "[0.0, nan, 7.5]")
    # The jump at offset 1 is held until a reading more than two seconds later; none comes, so it is not published.
    assert {k for k in got if k[0] == "tlm.bridge.x-PRO"} == {("tlm.bridge.x-PRO", 0, 0), ("tlm.bridge.x-PRO", 9, 0), ("tlm.bridge.x-PRO", 9, 1)}
    assert got[("tlm.bridge.x-PRO", 9, 0)] == (2, "[]") and got[("tlm.bridge.x-PRO", 9, 1)] == (1, "[5.0]")
    assert got[("tlm.gas-PRO", 1, 0)][1] == "[25.0, 1.0]" and ("tlm.gas-PRO", 2, 0) not in got
    assert got[("tlm.water-PRO", 1, 0)] == (3, "[4.0]") and len(got) == 6
    members = {(r.sensor_id, r.member) for r in cleaned.processed_series(p, c).collect()}
    assert members == {("b", f"{at}_0.0"), ("g", f"{at}_25.0_1.0"), ("w", f"{at}_4.0")}


def test_hourly_counts_and_statistics(spark):
    rows = [("a", 0, 0, [1.0]), ("a", 3_599_999, 2, [4.0, 9.0]), ("a", 5, 0, [NAN]), ("a", 5, 1, []), ("a", 3_600_000, 0, [NAN])]
    got = cleaned.hourly(spark.createDataFrame(rows, "sensor_id string, time long, level int, values array<float>"))
    assert sorted(map(tuple, got.collect())) == [("a", 0, 4, 2, 1.0, 4.0, 2.5, 2), ("a", 3_600_000, 1, 0, None, None, None, 0)]
    assert not any(math.isnan(r.mean_value or 0) for r in got.collect())

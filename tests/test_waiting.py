"""Streams whose rows wait: late configuration changes and open spike holds, under splits, replays and restarts."""

import os
import random
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeline import streaming
from gaugeline.plans import configuration
from gaugeline.sources.packets import read_table
from tests.builders import changes, packets

ARRIVAL = ["ingest_ms", "topic", "kafka_partition", "kafka_offset"]


def add_file(df, folder, name):
    """Adds one Parquet file with the rows of ``df`` to a table that a stream watches."""
    time.sleep(0.05)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"))


def same(a, b):
    columns = sorted(a.columns)
    assert sorted(map(repr, a.select(*columns).collect())) == sorted(map(repr, b.select(*columns).collect()))


def test_changes_reach_readings_without_a_restart(spark, data_root, tmp_path):
    source, live = os.path.join(data_root, "sf0.001"), str(tmp_path / "live")
    p = read_table(spark, source, "packets").where("topic like 'tlm.bridge%'")
    c = read_table(spark, source, "config_changes")
    cuts = [0, *p.approxQuantile("ingest_ms", [0.3, 0.6], 0.01), float("inf")]
    replayed = p.where(F.col("ingest_ms") < cuts[1]).limit(50)
    for k in range(3):
        part = p.where((F.col("ingest_ms") >= cuts[k]) & (F.col("ingest_ms") < cuts[k + 1])).orderBy(*ARRIVAL)
        add_file(part.unionByName(replayed), f"{live}/packets.parquet", f"p{k}")
        # Changes come up to 50 seconds after packets that they apply to.
        due = (F.col("changed_ms") >= cuts[k] - 50_000 * (k > 0)) & (F.col("changed_ms") < cuts[k + 1] - 50_000)
        add_file(c.where(due), f"{live}/config_changes.parquet", f"c{k}")
        if k == 1:
            streaming.stream_live_config(spark, live, work=f"{live}/work", max_files_per_trigger=1)
    same(streaming.stream_live_config(spark, live, work=f"{live}/work", max_files_per_trigger=1), configuration.config_asof(spark, source))


def released(rows, lo, hi, timeout):
    """The rule for one sensor's readings (offset, arrival, time, value), one by one."""
    out, held, deadline, opened = {}, [], None, None

    def give(outcome, repair=False):
        good = (lo + hi) / 2
        for o, v in held:
            if lo < v < hi:
                good = v
            out[o] = (good if repair and not lo < v < hi else v, outcome)
        held.clear()

    for offset, arrival, at, v in rows:
        if held and arrival > opened + timeout:
            give("expired")
        if held and at <= deadline:
            held.append((offset, v))
            continue
        if held:
            ok = held[-1][1] < hi and v > lo
            give("repaired" if ok else "released", ok)
        if lo < v < hi:
            out[offset] = (v, "passed")
        else:
            held.append((offset, v))
            deadline, opened = at + 2000, arrival
    give("expired")
    return out


@pytest.mark.parametrize("runs", [(4,), (1, 2, 4)])
def test_no_reading_is_lost_to_a_hold(spark, tmp_path, runs):
    """Made-up series with jumps, pauses in arrival and replays."""
    rng, rows, at, arrival = random.Random(5), [], 0, 1_000_000
    for k in range(400):
        at += rng.choice([300, 700, 1500])
        arrival += rng.choice([300, 700, 1500]) + (90_000 if rng.random() < 0.02 else 0)
        rows.append((rng.choice("aaab"), "tlm.bridge.x", k, arrival, at, [(at, 0, [rng.choice([1, 2, 3, 50, -50])])], "PV"))
    live, band = str(tmp_path / "live"), {"bridge_dynamic": {"burrMin": -10, "burrMax": 10}}
    os.makedirs(live)
    changes(spark, [(1, s, "bridge", "added", band, 0) for s in "ab"]).write.parquet(f"{live}/config_changes.parquet")
    done = 0
    for until in runs:
        for k in range(done, until):
            add_file(packets(spark, rows[100 * k:100 * k + 100] + rows[40:60] * (k > 0)), f"{live}/packets.parquet", f"p{k}")
        done = until
        got = streaming.stream_hold_release(spark, live, work=f"{live}/work", max_files_per_trigger=1, timeout_ms=60_000)
    want = {}
    for s in "ab":
        want |= released([(r[2], r[3], r[4], r[5][0][2][0]) for r in rows if r[0] == s], -10, 10, 60_000)
    result = got.collect()
    assert len(result) == len(rows) and {r.kafka_offset: (r.value, r.outcome) for r in result} == want
    assert {o for _, o in want.values()} == {"passed", "repaired", "released", "expired"}

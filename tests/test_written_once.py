"""Readings that several outputs need are made once and read back; a first merge keeps no second copy."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gaugeline.plans import bridge, domains, history
from tests.builders import changes, packets

ROWS = [("S1", "tlm.bridge.a", k, 1_000_000 + k, 3000 * k + 50, [(3000 * k, 0, [float(k)])], "PV") for k in range(9)]


@pytest.fixture
def tables(spark):
    doc = {"bridge_dynamic": {"burrMin": -10, "burrMax": 10, "zero": 0}}
    return packets(spark, ROWS), changes(spark, [(1, "S1", "bridge", "added", doc, 0)])


def test_bridge_outputs_share_despiked_readings(tables):
    out = bridge.run(*tables)
    assert all(any("bridge-graded" in f for f in out[kind].inputFiles()) for kind in ("processed", "alarms", "recent"))


def test_throttling_reads_graded_readings_back(tables):
    assert all("marked-alarms" in f for f in bridge.marked_alarms(*tables).inputFiles())


def test_legacy_outputs_share_despiked_readings(tables):
    out = domains.run_legacy(*tables)
    assert all(any("legacy-graded" in f for f in out[kind].inputFiles()) for kind in ("processed", "alarms", "recent"))


def test_first_merge_needs_no_checkpoint(spark, tables, monkeypatch):
    monkeypatch.setattr(type(tables[0]), "checkpoint", None)
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "table")
    history.merge_readings(spark, history.history_rows(tables[0]), path)
    assert spark.read.parquet(path).select(F.count("*")).first()[0] == len(ROWS)

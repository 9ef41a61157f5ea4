"""Small tables built by the tests: packets and configuration changes."""

from __future__ import annotations

import json

from gaugeline.sources.packets import PACKET_SCHEMA

CHANGE_SCHEMA = "change_id bigint, node string, domain string, op string, json string, changed_ms bigint"


def packets(spark, rows):
    """rows: (sensor_id, topic, offset, ingest_ms, rtime, entries, data_type) with entries [(time, level, [v...])]."""
    out = []
    for sid, topic, off, ingest, rtime, entries, dtype in rows:
        out.append((sid, topic, 0, off, ingest, "LOC-" + sid, "T01", "S001", "gauge", dtype, "M",
                    rtime, [(t, lvl, [float(x) for x in vals]) for t, lvl, vals in entries]))
    return spark.createDataFrame(out, PACKET_SCHEMA)


def one_per_packet(sid, topic, pairs, dtype="PV", start_ingest=1_000_000):
    """Each (time, value) pair as its own packet, consumed in the given order."""
    return [(sid, topic, i, start_ingest + i, t + 50, [(t, 0, [v])], dtype) for i, (t, v) in enumerate(pairs)]


def changes(spark, rows):
    """rows: (change_id, node, domain, op, document or None, changed_ms)."""
    return spark.createDataFrame(
        [(cid, node, dom, op, None if doc is None else (doc if isinstance(doc, str) else json.dumps(doc)), ms)
         for cid, node, dom, op, doc, ms in rows], CHANGE_SCHEMA)

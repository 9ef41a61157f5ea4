"""History store edits against a brute-force replay of the same edits."""

import random

import pyarrow as pa

from gaugeline.operators import history as h

CELLS = "row_key string, family string, qualifier string, value string, version_ms bigint"
EDITS = "edit_id bigint, op string, row_key string, family string, qualifier string, value string, version_ms bigint"


def brute(cells, edits, ops):
    store = {(r, f, q, v): val for r, f, q, val, v in cells}
    for eid, op, r, f, q, val, v in sorted(edits):
        if op not in ops:
            continue
        if op == "put":
            if f is not None and q is not None:
                store[(r, f, q, v)] = val
        elif f is None:
            store = {k: x for k, x in store.items() if k[0] != r}
        elif q is None:
            store = {k: x for k, x in store.items() if (k[0], k[1]) != (r, f)}
        else:
            vs = [k for k in store if k[:3] == (r, f, q)]
            if vs:
                del store[max(vs, key=lambda k: k[3])]
    return sorted((k[0], k[1], k[2], k[3], x) for k, x in store.items())


def rows(df):
    return sorted((r.row_key, r.family, r.qualifier, r.version_ms, r.value) for r in df.collect())


CELL_ROWS = [("k1", "info", "a", "x1", 1), ("k1", "info", "a", "x2", 2), ("k1", "info", "b", "y", 1),
             ("k1", "raw", "values", "[1.0]", 1), ("k2", "info", "a", "z", 5), ("k3", "info", "a", "w", 7)]
EDIT_ROWS = [(1, "delete", "k1", "info", "a", None, 9), (2, "put", "k1", "info", "a", "x3", 3),
             (3, "delete", "k1", "info", "a", None, 9), (4, "put", "k2", "info", "c", "new", 1),
             (5, "delete", "k2", "info", None, None, 9), (6, "put", "k2", "info", "a", "again", 6),
             (7, "delete", "k3", None, None, None, 9), (8, "put", "k4", None, "a", "ignored", 1),
             (9, "delete", "k9", "info", "a", None, 9), (10, "put", "k1", "info", "b", "y2", 1)]


def test_compact_matches_replay(spark):
    c, e = spark.createDataFrame(CELL_ROWS, CELLS), spark.createDataFrame(EDIT_ROWS, EDITS)
    assert rows(h.compact(c, e)) == brute(CELL_ROWS, EDIT_ROWS, {"put", "delete"})


def test_compact_replays_many_versions_in_one_pass(spark):
    """Made-up cells with many versions, put again and deleted in turn, in more than one Arrow batch."""
    rng = random.Random(3)
    key = lambda: (f"k{rng.randint(0, 9)}", rng.choice(["info", "raw"]), rng.choice("ab"))
    stored = {(*key(), v): f"x{v}" for v in rng.choices(range(40), k=300)}
    cells = [(r, f, q, value, v) for (r, f, q, v), value in stored.items()]
    edits = []
    for i in range(400):
        r, f, q = key()
        if rng.random() < 0.5:
            edits.append((i, "put", r, f, q, f"y{i}", rng.randint(0, 40)))
        else:
            edits.append((i, "delete", r, f if i % 20 else None, q if i % 10 else None, None, 99))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = h.compact(spark.createDataFrame(cells, CELLS), spark.createDataFrame(edits, EDITS))
        assert rows(found) == brute(cells, edits, {"put", "delete"})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_replay_carries_a_cell_from_batch_to_batch():
    names = [*h.CELL, "kind", "version_ms", "value"]
    events = [("k", "f", "q", "init", 1, "a"), ("k", "f", "q", "put", 5, "b"), ("k", "f", "q", "del", None, None), ("k", "f", "q", "put", 3, "c"),
              ("m", "f", "q", "put", 1, "d"), ("m", "f", "q", "wipe", None, None), ("n", "f", "q", "put", 2, "e")]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, e))], pa.schema([(c, pa.int64() if c == "version_ms" else pa.string()) for c in names]))
               for e in events]
    found = [tuple(r.values()) for b in h.replay(batches) for r in b.to_pylist()]
    assert found == [("k", "f", "q", 1, "a"), ("k", "f", "q", 3, "c"), ("n", "f", "q", 2, "e")]


def test_delete_matches_replay(spark):
    c, e = spark.createDataFrame(CELL_ROWS, CELLS), spark.createDataFrame(EDIT_ROWS, EDITS)
    out = rows(h.delete(c, e))
    assert out == brute(CELL_ROWS, EDIT_ROWS, {"delete"})
    assert set(out) <= set(rows(c))


def test_upsert_matches_replay_and_is_idempotent(spark):
    c, e = spark.createDataFrame(CELL_ROWS, CELLS), spark.createDataFrame(EDIT_ROWS, EDITS)
    once = h.upsert(c, e)
    assert rows(once) == brute(CELL_ROWS, EDIT_ROWS, {"put"})
    assert rows(h.upsert(once, e)) == rows(once)


def test_row_key_sorts_newest_first(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("B", "L", 1_000_000_000_000), ("B", "L", 1_000_000_000_001)],
                               "b string, l string, t bigint")
    keys = [r.k for r in df.select(h.row_key(F.col("b"), F.col("l"), F.col("t")).alias("k")).orderBy("t").collect()]
    assert keys[1] < keys[0]
    assert keys[0].startswith("9d5ed6:L:") and keys[0].endswith(str(9223372036854775807 - 1_000_000_000_000))

"""History store operations on a wide-column cell table.

A cell version is ``(row_key, family, qualifier, version_ms, value)``.  Row keys
put a bridge's newest findings first: ``<6 hex of md5(bridgeid)>:<location>:
<LONG_MAX - time>``.  Scans are key-range filters that reach the Parquet scan;
lookups are semi-joins; puts and deletes are joins and per-cell aggregates.
Only a batch that mixes puts and deletes on the same cell needs the order of
edits within that cell, and that is replayed per cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import LONG_MAX

CELL = ["row_key", "family", "qualifier"]
VERSION = [*CELL, "version_ms"]
STORE_COLUMNS = [*VERSION, "value"]
STORE_SCHEMA = "row_key string, family string, qualifier string, version_ms bigint, value string"


def row_key(bridgeid: Column, location: Column, time: Column) -> Column:
    """Row key whose newest times sort first for one bridge and location."""
    return F.concat_ws(":", F.substring(F.md5(bridgeid), 1, 6), location, (F.lit(LONG_MAX) - time).cast("string"))


def scan(cells: DataFrame, start_key: str, stop_key: str | None) -> DataFrame:
    """Every cell version with ``start_key <= row_key < stop_key`` (byte order); empty stop is unbounded."""
    cond = F.col("row_key") >= F.lit(start_key)
    if stop_key:
        cond = cond & (F.col("row_key") < F.lit(stop_key))
    return cells.filter(cond)


def lookup(cells: DataFrame, keys: DataFrame, family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Newest version of each cell of the given row keys, optionally one family or column."""
    c = cells
    if family is not None:
        c = c.filter(F.col("family") == family)
    if qualifier is not None:
        c = c.filter(F.col("qualifier") == qualifier)
    c = c.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    newest = c.groupBy(*CELL).agg(F.max_by(F.struct("version_ms", "value"), F.col("version_ms")).alias("n"))
    return newest.select(*CELL, "n.version_ms", "n.value")


def _puts(edits: DataFrame) -> DataFrame:
    """Put edits that name a cell, the last one per version winning."""
    p = edits.filter((F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    return p.groupBy(*VERSION).agg(F.max_by("value", "edit_id").alias("value"))


def upsert(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Store after the puts of an edit batch: new versions added, existing versions' values replaced."""
    puts = _puts(edits)
    kept = cells.select(*STORE_COLUMNS).join(puts.select(*VERSION), VERSION, "left_anti")
    return kept.unionByName(puts.select(*STORE_COLUMNS))


def _delete_kinds(edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    d = edits.filter(F.col("op") == "delete")
    rows = d.filter(F.col("family").isNull()).select("row_key", "edit_id")
    fams = d.filter(F.col("family").isNotNull() & F.col("qualifier").isNull()).select("row_key", "family", "edit_id")
    cells = d.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull()).select(*CELL, "edit_id")
    return rows, fams, cells


def delete(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Store after the deletes of an edit batch.

    Deletes only remove, so their order does not change the result: a cell
    delete issued ``k`` times removes the ``k`` newest versions of the cell,
    and family and row deletes remove everything under them.
    """
    rows, fams, cell_dels = _delete_kinds(edits)
    s = (cells.select(*STORE_COLUMNS)
         .join(rows.select("row_key").distinct(), "row_key", "left_anti")
         .join(fams.select("row_key", "family").distinct(), ["row_key", "family"], "left_anti"))
    k = cell_dels.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_k"))
    hit = s.join(k, CELL, "inner")
    w = Window.partitionBy(*CELL).orderBy(F.col("version_ms").desc())
    survivors = hit.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") > F.col("_k"))
    untouched = s.join(k.select(*CELL), CELL, "left_anti")
    return untouched.unionByName(survivors.select(*STORE_COLUMNS))


def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replays events sorted by cell and edit order: init and put set a version, del drops the cell's newest
    version, wipe clears the cell.  Gives the versions that are left; memory holds those of one cell."""
    cell, versions, newest = None, {}, []
    schema = pa.schema([(c, pa.int64() if c == "version_ms" else pa.string()) for c in STORE_COLUMNS])

    def left(cells: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*cells) if cells else [()] * len(schema), schema)], schema=schema)

    for batch in batches:
        out = []
        for *key, kind, version, value in zip(*(batch.column(batch.schema.names.index(c)).to_pylist() for c in (*CELL, "kind", "version_ms", "value"))):
            if key != cell:
                out.extend((*cell, *v) for v in versions.items())
                cell, versions, newest = key, {}, []
            if kind in ("init", "put"):
                versions[version] = value
                heapq.heappush(newest, -version)
            elif kind == "wipe":
                versions, newest = {}, []
            else:
                # A version that was put twice or dropped already is still in the heap.
                while newest and -newest[0] not in versions:
                    heapq.heappop(newest)
                if newest:
                    del versions[-heapq.heappop(newest)]
        yield left(out)
    if versions:
        yield left([(*cell, *v) for v in versions.items()])


def compact(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Store after the whole edit batch, puts and deletes in edit order.

    Cells no edit touches are kept by an anti-join.  The events of each
    touched cell (its versions, puts, cell deletes, and the family and row
    deletes that reach it) are replayed in edit order, in one pass over sorted
    events.
    """
    store = cells.select(*STORE_COLUMNS)
    puts = edits.filter((F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    rows, fams, cell_dels = _delete_kinds(edits)
    cell_keys = store.select(*CELL).unionByName(puts.select(*CELL)).distinct()
    wipes = (cell_keys.join(fams, ["row_key", "family"]).select(*CELL, "edit_id")
             .unionByName(cell_keys.join(rows, "row_key").select(*CELL, "edit_id")))
    ev_cols = [*CELL, F.col("seq").cast("bigint"), "kind", F.col("version_ms").cast("bigint"),
               F.col("value").cast("string")]
    events = (puts.select(*CELL, F.col("edit_id").alias("seq"), F.lit("put").alias("kind"), "version_ms", "value")
              .unionByName(cell_dels.select(*CELL, F.col("edit_id").alias("seq"), F.lit("del").alias("kind"),
                                            F.lit(None).cast("bigint").alias("version_ms"),
                                            F.lit(None).cast("string").alias("value")))
              .unionByName(wipes.select(*CELL, F.col("edit_id").alias("seq"), F.lit("wipe").alias("kind"),
                                        F.lit(None).cast("bigint").alias("version_ms"),
                                        F.lit(None).cast("string").alias("value")))
              .select(*ev_cols))
    touched = events.select(*CELL).distinct()
    untouched = store.join(touched, CELL, "left_anti")
    init = store.join(touched, CELL, "left_semi").select(*CELL, F.lit(-1).cast("bigint").alias("seq"),
                                                          F.lit("init").alias("kind"), "version_ms", "value")
    ordered = init.unionByName(events).repartition(*CELL).sortWithinPartitions(*CELL, "seq")
    return untouched.unionByName(ordered.mapInArrow(replay, STORE_SCHEMA))

"""History store reports and writers: finding row keys, key-range scans, lookups,
edit batches, storing findings as cells, and an idempotent readings history
partitioned by domain and local day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of, local_day, DEFAULT_UTC_OFFSET_MS
from gaugeline.operators import history as h
from gaugeline.operators import quality as q
from gaugeline.operators.joins import small_side
from gaugeline.plans.quality import BRIDGE_PREFIX
from gaugeline.plans.readings import raw_output
from gaugeline.session import subfolders, work_dir
from gaugeline.sources.packets import COORDINATES, read_packets, read_table

# Cells written per completeness finding, in family ``info``: qualifier and source column.
# The equipment-name qualifier keeps the store's historical spelling.
FINDING_CELLS = [("monitoring_code", "monitoring_code"), ("eqipment_name", "equipment_name"),
                 ("actual_number", "actual_number"), ("theory_number", "theory_number"), ("time", "time")]


def _findings(spark: SparkSession, data_dir: str) -> DataFrame:
    p = q.catalogued_packets(read_packets(spark, data_dir, BRIDGE_PREFIX), read_table(spark, data_dir,
                                                                                      "equipment_catalog"))
    f = q.completeness(p)
    return f.withColumn("row_key", h.row_key(F.col("bridgeid"), F.col("location"), F.col("packet_time")))


def history_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """History row key of every bridge completeness finding."""
    return _findings(spark, data_dir).select(*COORDINATES, "row_key")


def finding_cells(findings: DataFrame) -> DataFrame:
    """Five ``info`` cells per finding under its row key, versioned by the packet's ingest time."""
    cells = F.array(*[F.struct(F.lit(qual).alias("qualifier"), F.col(src).cast("string").alias("value"))
                      for qual, src in FINDING_CELLS])
    return (findings.select("row_key", F.col("ingest_ms").alias("version_ms"), F.explode(cells).alias("c"))
            .select("row_key", F.lit("info").alias("family"), "c.qualifier", "version_ms", "c.value")
            .dropDuplicates())


def append_cells(cells: DataFrame, store_path: str) -> None:
    """Appends cell versions to the history store table at ``store_path``."""
    cells.select(*h.STORE_COLUMNS).write.mode("append").parquet(store_path)


def findings_history_write(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Stores bridge completeness findings as history cells and returns the cells written."""
    cells = finding_cells(_findings(spark, data_dir))
    if store_path:
        append_cells(cells, store_path)
    return cells.select("row_key", "family", "qualifier", "version_ms", "value")


def history_scan(spark: SparkSession, data_dir: str, start_key: str = "4", stop_key: str = "8") -> DataFrame:
    """Every cell version in a row-key range, start inclusive and stop exclusive."""
    return h.scan(read_table(spark, data_dir, "history_cells"), start_key, stop_key).select(*h.STORE_COLUMNS)


def history_lookup(spark: SparkSession, data_dir: str, family: str | None = None,
                   qualifier: str | None = None) -> DataFrame:
    """Newest version of each cell of the row keys named by the edit batch."""
    return h.lookup(read_table(spark, data_dir, "history_cells"), read_table(spark, data_dir, "history_edits"),
                    family, qualifier).select(*h.STORE_COLUMNS)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after applying the batch's puts."""
    return h.upsert(read_table(spark, data_dir, "history_cells"), read_table(spark, data_dir, "history_edits"))


def history_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after applying the batch's cell, family and row deletes."""
    return h.delete(read_table(spark, data_dir, "history_cells"), read_table(spark, data_dir, "history_edits"))


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after the whole edit batch, puts and deletes in sequence."""
    return h.compact(read_table(spark, data_dir, "history_cells"), read_table(spark, data_dir, "history_edits"))


# ------------------------------------------------------------------ readings history

READING_ID = [*COORDINATES, "pos"]


def history_rows(packets: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Raw readings with the partition columns ``domain`` and local ``day`` of the sample time."""
    return (raw_output(packets).withColumn("domain", domain_of("topic"))
            .withColumn("day", local_day("time", utc_offset_ms)))


def merge_readings(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merges readings into the history table at ``table_path``, partitioned by domain and day.

    Only the partitions the batch touches are rewritten.  Existing rows of
    those partitions are unioned with the batch; one row per reading identity
    survives, the batch's version winning.  Where there are existing rows, the
    merged ones are checkpointed to the shared checkpoint folder before the
    partition overwrite, so the write never reads the files it replaces.
    """
    merged = batch = batch.dropDuplicates(READING_ID)
    if any(name.startswith("domain=") for name in subfolders(spark, table_path)):
        current = spark.read.parquet(table_path)
        parts = batch.select("domain", "day").distinct()
        old = current.join(small_side(parts, 100_000), ["domain", "day"], "left_semi")
        merged = batch.withColumn("_new", F.lit(1)).unionByName(old.withColumn("_new", F.lit(0)))
        merged = (merged.groupBy(*READING_ID)
                  .agg(F.max_by(F.struct(*[c for c in batch.columns if c not in READING_ID]), "_new").alias("r"))
                  .select(*READING_ID, "r.*"))
        if spark.sparkContext.getCheckpointDir() is None:
            work_dir(spark, "checkpoint")
        merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("domain", "day").parquet(table_path))


def readings_history_append(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Appends the readings to the partitioned history table and returns it; a rerun adds nothing."""
    path = table_path or os.path.join(work_dir(spark, "readings-history"), "table")
    rows = history_rows(read_packets(spark, data_dir))
    merge_readings(spark, rows, path)
    cols = ["out_topic", "sensor_id", *COORDINATES, "pos", "location", "terminal", "sensor", "sensor_type",
            "data_type", "monitoring", "rtime", "time", "level", "values", "domain", "day"]
    return spark.read.parquet(path).select(*cols)


# ------------------------------------------------------------------ reference SQL (DuckDB) for tests

HISTORY_SCAN_SQL = """
SELECT row_key, family, qualifier, version_ms, value FROM history_cells WHERE row_key >= '4' AND row_key < '8'
"""

HISTORY_LOOKUP_SQL = """
SELECT row_key, family, qualifier, arg_max(version_ms, version_ms) AS version_ms, arg_max(value, version_ms) AS value
FROM history_cells WHERE row_key IN (SELECT row_key FROM history_edits)
GROUP BY row_key, family, qualifier
"""

HISTORY_UPSERT_SQL = """
WITH puts AS (SELECT row_key, family, qualifier, version_ms, arg_max(value, edit_id) AS value FROM history_edits
              WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL
              GROUP BY row_key, family, qualifier, version_ms)
SELECT c.row_key, c.family, c.qualifier, c.version_ms, c.value FROM history_cells c
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = c.row_key AND p.family = c.family
                  AND p.qualifier = c.qualifier AND p.version_ms = c.version_ms)
UNION ALL SELECT row_key, family, qualifier, version_ms, value FROM puts
"""

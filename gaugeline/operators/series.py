"""Earlier rows of a long series, without gathering the series in one task.

A series is one sensor's or location's rows in arrival order.  It is divided
into slices of arrival time, and windows run within a slice.  Each slice gets
the last rows before it handed over, so its first rows see what they would see
in one pass.  A busy sensor's work spreads over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Arrival time of one slice.
SLICE_MS = 3_600_000
SLICE = "slice"
#: Readings for each partition of a step that sorts them.
TASK_READINGS = 100_000


def partitions_for(rows: DataFrame) -> int:
    """How many partitions give each about ``TASK_READINGS`` readings; a packet counts by its entries."""
    size = F.greatest(F.size("entries.time"), F.lit(1)) if "entries" in rows.columns else F.lit(1)
    return max(1, -(-(rows.agg(F.sum(size)).first()[0] or 0) // TASK_READINGS))


def partitioned(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Rows hash-partitioned by ``keys``; where more than one partition is needed, they stay as many as that.

    Packets in a shuffle are a small fraction of the size of their sorted
    readings.  Partitions that Spark merges by their size in the shuffle can
    therefore outgrow a task's memory; those asked for by number are not merged.
    """
    return rows.repartition(partitions, *keys) if partitions and partitions > 1 else rows.repartition(*keys)


def slice_of(arrival: str = "ingest_ms", slice_ms: int = SLICE_MS) -> Column:
    return F.floor(F.col(arrival) / slice_ms).alias(SLICE)


def with_earlier(rows: DataFrame, key: str, order: list[str], value: Column, among: Column, count: int, into: str,
                 first: str | None = None) -> DataFrame:
    """Add the array ``into``: ``value`` of the last ``count`` rows before each row for which ``among`` holds, oldest first.

    Fewer values at the start of a series.  With ``first`` a column of that name
    holds ``value`` of the series' first row of all.  ``rows`` has the column
    ``slice``; rows that are already partitioned by ``key`` and ``slice`` are not
    moved again.
    """
    keys = [key, SLICE]
    names = rows.columns
    over = f"over (partition by `{key}`, {SLICE} order by {', '.join(order)})"
    r = rows.withColumn("_value", value).withColumn("_counts", F.when(among, F.col("_value")))
    back = [F.expr(f"lag(_counts, {k}) ignore nulls {over}").alias(f"_back{k}") for k in range(count, 0, -1)]
    r = r.select("*", *back, F.expr(f"lead(_counts, {count}) ignore nulls {over}").alias("_later"))

    # A slice hands on its last values; one without any hands on what it was given.
    own = F.struct(*order, F.col("_value").alias("value"))
    ends = r.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_counts").isNotNull() & F.col("_later").isNull(), own))).alias("_last"),
        *([F.min_by("_value", F.struct(*order)).alias("_first")] if first else []))
    ends = ends.withColumn("_last", F.when(F.size("_last") > 0, F.transform("_last", lambda x: x["value"])))
    slices = f"over (partition by `{key}` order by {SLICE})"
    before = F.array(*[F.expr(f"lag(_last, {k}) ignore nulls {slices}") for k in range(count, 0, -1)])
    handed = ends.select(*keys, before.alias("_before"), *([F.expr(f"first(_first) {slices}").alias("_first")] if first else []))

    near = F.array(*[F.col(f"_back{k}") for k in range(count, 0, -1)])
    present = lambda values: F.filter(values, lambda x: x.isNotNull())
    r = r.join(handed, keys, "left").withColumn("_every", F.concat(F.flatten(present(F.col("_before"))), present(near)))
    every = F.slice("_every", F.greatest(F.size("_every") - count, F.lit(0)) + 1, count)
    return r.select(*names, every.alias(into), *([F.col("_first").alias(first)] if first else []))

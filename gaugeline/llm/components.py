"""Intermediate tables in shared storage, and connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it was running.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Arrow batches of this session hold fewer rows: long texts would make them large for workers and executors."""
    spark.conf.set(BATCH_ROWS, str(rows))


def with_hint(df: DataFrame, key: str, keys: DataFrame, into: str) -> DataFrame:
    """Add a boolean: false where ``key`` is surely not in ``keys``, true where it may be.

    The hint is one bit of a map of 8 MB, whatever the number of keys, so rows
    can be told apart without moving them; with very many keys it is true more
    often than needed.  An exact join has to follow on the rows where it is true.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 26)) + 1
    bits = keys.select(place(key).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    spot = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(spot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    own = df.withColumn("_bucket", F.bitmap_bucket_number(place(key))).join(F.broadcast(bits), "_bucket", "left")
    hint = F.call_function("shiftright", byte, (spot % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return own.withColumn(into, F.coalesce(hint, F.lit(False))).drop("_bucket", "_bits")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (columns a, b): one row (node, root), root the smallest node.

    Alternates the published large-star and small-star steps: nodes hand their
    larger, then their smaller neighbours to the smallest node they know, until
    every node hangs directly under its root.  Each step is a minimum for each
    node and a join, so no component ever meets in one task, and the number of
    steps grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = stored(spark, links, "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(spark, moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = now

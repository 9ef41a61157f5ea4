"""Sharding along a Hilbert curve, for files that prune on several columns at once.

Each metadata column is cut into quantiles, the quantile numbers are the
coordinates of a cell, and the cells are ordered along a Hilbert curve, whose
neighbours are neighbours in every dimension.  Equal runs of that order become
shards, so the minimum and maximum of each column in a shard's files stay close
together and a filter on any of the columns skips most files.

Ranks are exact and need no global sort: rows are counted for each cell and
hash slice, the counts are summed along the curve, and rows are numbered inside
their slice only.  A cell that holds a third of all rows is shared by
``SLICES`` groups.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gaugeline.llm.columns import let

SLICES = 256


def _trailing_ones(i: int) -> int:
    n = 0
    while i & 1:
        i, n = i >> 1, n + 1
    return n


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates have ``bits`` bits each.

    Follows the published Gray-code formulation: at every level the coordinate
    bits are turned into the frame of the current sub-cube, whose entry corner
    and direction are carried along.
    """
    d = len(coordinates)
    full = (1 << d) - 1
    shift = lambda name, x, by: F.call_function(name, x, by)
    rotated = lambda x, by: (shift("shiftleft", x, by).bitwiseOR(shift("shiftright", x, d - by))).bitwiseAND(F.lit(full))
    table = lambda f: F.array(*[F.lit(f(w)) for w in range(1 << d)])
    gray = lambda w: w ^ (w >> 1)
    rank = {gray(w): w for w in range(1 << d)}
    ranks = table(lambda code: rank[code])
    entries = table(lambda w: gray(2 * ((w - 1) // 2)) if w else 0)
    turns = table(lambda w: _trailing_ones(w if w % 2 else w - 1) % d if w else 0)

    def level(state: Column, i: Column) -> Column:
        corner = F.lit(0)
        for k, c in enumerate(coordinates):
            corner = corner.bitwiseOR(F.shiftleft(shift("shiftright", c.cast("int"), i).bitwiseAND(F.lit(1)), k))
        turn = (state["turn"] + 1) % d
        back = (F.lit(d) - turn) % d
        return let(F.element_at(ranks, rotated(corner.bitwiseXOR(state["entry"]), back) + 1), lambda w: F.struct(
            F.shiftleft(state["index"], d).bitwiseOR(w.cast("long")).alias("index"),
            state["entry"].bitwiseXOR(rotated(F.element_at(entries, w + 1), turn)).alias("entry"),
            ((state["turn"] + F.element_at(turns, w + 1) + 1) % d).cast("int").alias("turn")))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(bits - 1, -1, -1)]), start, level, lambda s: s["index"])


def _number(df: DataFrame, name: str) -> Column:
    """A number that orders as the column does; of a string, its first seven bytes."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    first = F.rpad(F.substring(F.hex(F.encode(F.col(name).cast("string"), "UTF-8")), 1, 14), 14, "0")
    return F.conv(first, 16, 10).cast("double")


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, key: str, bits: int = 4) -> DataFrame:
    """Add ``shard`` (from 0), ``slot`` (gapless from 0 in each shard) and ``curve_index`` to every row.

    Shard sizes differ by one row at most.  A null dimension counts as the
    lowest value; rows that are equal in ``key`` and all dimensions follow each
    other in any order; an empty table stays empty.  Input columns named like
    the three new ones are replaced.
    """
    df = df.drop("shard", "slot", "curve_index")
    cuts = df.select(*[F.percentile_approx(_number(df, n), [i / (1 << bits) for i in range(1, 1 << bits)], 10_000)
                       for n in dimensions]).first()

    def code(name: str, own: list[float]) -> Column:
        above = lambda x: sum((F.coalesce(x > cut, F.lit(False)).cast("int") for cut in sorted(set(own or []))), F.lit(0))
        return let(_number(df, name), above)

    codes = F.array(*[code(name, own) for name, own in zip(dimensions, cuts)])
    cell = let(codes, lambda c: hilbert_index([c[k] for k in range(len(dimensions))], bits))
    place = F.struct(cell.alias("cell"),
                     F.pmod(F.xxhash64(F.col(key)), F.lit(SLICES)).cast("int").alias("slice"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), place.alias("place"))
    rows = rows.select("row", "place.cell", "place.slice")

    counts = rows.groupBy("cell", "slice").agg(F.count("*").alias("n"))
    along = Window.orderBy("cell")
    totals = counts.groupBy("cell").agg(F.sum("n").alias("of_cell")).select(
        "cell", (F.sum("of_cell").over(along) - F.col("of_cell")).alias("before_cell"),
        F.sum("of_cell").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("cell").orderBy("slice")
    offsets = counts.join(totals, "cell").select(
        "cell", "slice", "total", (F.col("before_cell") + F.sum("n").over(inside) - F.col("n")).alias("before"))

    order = Window.partitionBy("cell", "slice").orderBy(F.col(f"row.`{key}`"), *[F.col(f"row.`{n}`") for n in dimensions])
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1).join(offsets, ["cell", "slice"])
    at = F.col("before") + F.col("rank")
    shard = F.expr(f"(before + rank) * {shards} div total")
    return ranked.select("row.*", shard.cast("int").alias("shard"),
                         (at - F.expr(f"(((before + rank) * {shards} div total) * total + {shards - 1}) div {shards}")).alias("slot"),
                         F.col("cell").alias("curve_index"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, clustered by language, source and length."""
    text = F.col("text")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select(
        "doc_id", "lang", "source", "n_chars", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    return hilbert_shards(docs, ["lang", "source", "n_chars"], 16, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")

"""Exact top-k search by inner product with vector approximations.

Vectors are met in blocks.  In a block every component is quantised to a few
cells; the cells alone give an upper bound of each inner product.  Exact vectors
are then read in the order of their bounds until no bound reaches the kth best
score any more, so the result is exact.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 16
#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 16_384, 2_048
#: Exact vectors read first for each query, at least.
FIRST = 32
FOUND = "query_id long, vec_id long, score long"


def block_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query: (query id, vector id, score), ties to the smaller id."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum((high - low) / CELLS, 1e-9)
    cells = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    # A cell's borders, a little wider than they are, so that rounding never loses a vector.
    under, over = low + cells * width - 1e-6, low + (cells + 1) * width + 1e-6
    out, start = [], max(FIRST, k + 1)
    for at in range(0, len(queries), 64):
        part = queries[at:at + 64]
        bounds = np.maximum(part, 0) @ over.T + np.minimum(part, 0) @ under.T
        bounds[query_ids[at:at + 64, None] == ids[None]] = -np.inf
        first = np.argpartition(-bounds, start, axis=1)[:, :start] if len(ids) > start else np.tile(np.arange(len(ids)), (len(part), 1))
        for q, query in enumerate(part):
            near = first[q][np.isfinite(bounds[q, first[q]])]
            if not len(near):
                continue
            scores = vectors[near] @ query
            if len(near) >= k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                near = np.flatnonzero(bounds[q] >= least - 1e-3)
                scores = vectors[near] @ query
            best = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(best), query_ids[at + q]), ids[near[best]], np.rint(scores[best]).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table["vector"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and an array ``vector`` of whole numbers; those that
    are null or hold nulls take no part.  Shorter vectors count as filled up with
    zeros.  Ties go to the smaller vec_id.  Queries are met with all rows in
    blocks of bounded size, spread by a hash of vec_id.
    """
    usable = vectors.select("vec_id", "vector").where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    asked = usable.where(is_query)
    blocks = -(-max(usable.count(), 1) // BLOCK)
    askers = -(-max(asked.count(), 1) // QUERIES)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = usable.select("*", own(blocks).alias("block")).select("*", every(askers).alias("asker"))
    right = asked.select("*", own(askers).alias("asker")).select("*", every(blocks).alias("block"))

    def meet(_: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        a, b = _matrix(rows), _matrix(queries)
        size = max(a.shape[1], b.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (a, b))
        found = (block_top(rows["vec_id"].to_numpy(), a, queries["vec_id"].to_numpy(), b, k)
                 if len(a) and len(b) else (np.zeros(0, np.int64),) * 3)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    found = left.groupBy("block", "asker").cogroup(right.groupBy("block", "asker")).applyInArrow(meet, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by the inner product of components in 256ths."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.when(F.forall("embedding", finite), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).select("vec_id", whole.alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0, 5)

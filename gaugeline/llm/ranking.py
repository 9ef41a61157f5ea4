"""Ranked lexical search with exact scores: Block-Max MaxScore over index segments.

``indexed`` turns documents into segments, each a row with the sorted words of
some thousand documents and their posting lists.  Lists are cut into blocks, and
every block keeps its largest term count and smallest document length, which
bound the score of each of its documents for any corpus statistics.

``searched`` runs all queries on each segment.  The upper bounds of whole lists
split a query's terms: documents that only have the weaker, non-essential terms
cannot reach the best documents found so far, so candidates come from the
essential lists alone.  They meet the non-essential lists from the strongest to
the weakest, and the bound of a block rejects a candidate before the block is
decoded.  Tasks hand on their best documents and a window merges them.

A term is a run of ASCII letters, digits and all characters beyond ASCII; only
A-Z are folded.  Scores are whole numbers, so ranks do not depend on how
documents are dealt to segments.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.components import stored
from gaugeline.llm.words import WORD_BYTES, distinct, give_back, hash_spans, ranges, spans_of, text_blocks

#: Postings of a block, documents and postings of a segment, and characters of the queries searched in one pass.
BLOCK, DOCUMENTS, POSTINGS, QUERY_CHARACTERS = 64, 16_384, 2_000_000, 4_000_000
#: Weight of the document's length in hundredths.
LENGTH = 75

SEGMENT = ("ids binary, lengths binary, terms binary, holding binary, documents binary, times binary, block_last binary, "
           "block_most binary, block_shortest binary, n long, total long")


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number in each row."""
    starts, ends = spans_of(WORD_BYTES[data], offsets)
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def _segment(ids: list[np.ndarray], lengths: list[np.ndarray], terms: list[np.ndarray], docs: list[np.ndarray],
             times: list[np.ndarray]) -> dict:
    """One segment row; document numbers are stored as steps from posting to posting within a block."""
    term, doc, tf = np.concatenate(terms), np.concatenate(docs), np.concatenate(times)
    length = np.concatenate(lengths)
    order = np.lexsort((doc, term))
    term, doc, tf = term[order], doc[order], tf[order]
    words, first, holding = np.unique(term, return_index=True, return_counts=True)
    inside = np.arange(len(term)) - np.repeat(first, holding)
    begins = np.flatnonzero(inside % BLOCK == 0)
    ends = np.append(begins[1:], len(term))
    steps = np.diff(doc, prepend=0)
    steps[begins] = doc[begins]
    small = lambda x, kind: x.astype(kind).tobytes()
    return {"ids": small(np.concatenate(ids), np.int64), "lengths": small(length, np.int64), "terms": small(words, np.uint64),
            "holding": small(holding, np.int32), "documents": small(steps, np.int16), "times": small(tf, np.int32),
            "block_last": small(doc[ends - 1], np.int16), "block_most": small(np.maximum.reduceat(tf, begins), np.int32),
            "block_shortest": small(np.minimum.reduceat(length[doc], begins), np.int64),
            "n": len(length), "total": int(length.sum())}


def _segments(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in SEGMENT.split(", ")])
    parts: tuple[list, ...] = ([], [], [], [], [])
    documents = postings = 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([_segment(*parts)], kinds)

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_blocks(batch.column(1)):
            hashes, counts = terms_of(data, offsets)
            held = np.flatnonzero(counts)
            if not len(held):
                continue
            for begin in range(0, len(held), most):
                own = held[begin:begin + most]
                if documents + len(own) > most or postings > POSTINGS:
                    yield row()
                    parts, documents, postings = ([], [], [], [], []), 0, 0
                edges = np.concatenate(([0], np.cumsum(counts)))
                span = slice(edges[own[0]], edges[own[-1] + 1])
                words, _, number = distinct(hashes[span])
                doc = np.repeat(np.arange(len(own)), counts[own])
                pair, times = np.unique(number * len(own) + doc, return_counts=True)
                for part, values in zip(parts, (ids[first:end][own], counts[own], words[pair // len(own)], documents + pair % len(own), times)):
                    part.append(values)
                documents += len(own)
                postings += len(pair)
    if documents:
        yield row()
    give_back()


def indexed(docs: DataFrame, key: str = "doc_id", text: str = "text", segment: int = DOCUMENTS) -> DataFrame:
    """Index segments of all documents that have a term, at most ``segment`` (up to 32,768) in each; ``key`` is a whole number.

    Documents with a null key are left out; other columns do not matter.
    """
    return docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).mapInArrow(lambda batches: _segments(batches, segment), SEGMENT)


@dataclass
class Lists:
    """The posting lists of one segment."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    steps: np.ndarray
    times: np.ndarray
    block_first: np.ndarray
    block_last: np.ndarray
    block_most: np.ndarray
    block_shortest: np.ndarray

    @staticmethod
    def read(row: dict) -> Lists:
        own = lambda name, kind: np.frombuffer(row[name], kind)
        holding = own("holding", np.int32).astype(np.int64)
        edges = lambda sizes: np.concatenate(([0], np.cumsum(sizes)))
        return Lists(own("ids", np.int64), own("lengths", np.int64), own("terms", np.uint64), edges(holding),
                     own("documents", np.int16), own("times", np.int32), edges(-(-holding // BLOCK)), own("block_last", np.int16),
                     own("block_most", np.int32), own("block_shortest", np.int64))

    def decoded(self, term: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term counts of a list, or of some of its blocks."""
        begin, end = self.first[term], self.first[term + 1]
        if blocks is None:
            blocks = np.arange(self.block_first[term + 1] - self.block_first[term])
        starts = begin + blocks * BLOCK
        ends = np.minimum(starts + BLOCK, end)
        spots = ranges(starts, ends)
        sums = np.cumsum(self.steps[spots], dtype=np.int64)
        before = np.cumsum(ends - starts) - (ends - starts)
        # Steps begin anew in each block.
        owed = np.where(before > 0, sums[before - 1], 0)
        return sums - np.repeat(owed, ends - starts), self.times[spots]


@dataclass
class Statistics:
    """Number of documents with a term, number of all their terms, and the weight of each query term."""

    documents: int
    total: int
    terms: np.ndarray
    weights: np.ndarray

    def shares(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A term's part of the score before its weight; it grows with ``times`` and falls with ``lengths``."""
        m = 100 - LENGTH + (LENGTH * lengths * self.documents) // self.total
        times = times.astype(np.int64)
        return (1_000_000_000 * times) // (1000 * times + 8 * m)


def best_of_segment(lists: Lists, stats: Statistics, terms: np.ndarray, weights: np.ndarray, k: int, least: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of documents that may be among the best ``k``, all those scoring ``least`` or more included.

    ``terms`` are places in the segment's term list and ``weights`` their weights times their number in the query.
    """
    blocks = [slice(lists.block_first[t], lists.block_first[t + 1]) for t in terms]
    bounds = [w * stats.shares(lists.block_most[b], lists.block_shortest[b]) for b, w in zip(blocks, weights)]
    most = np.array([b.max() for b in bounds])
    order = np.argsort(most, kind="stable")
    reach = np.cumsum(most[order])
    essential = int(np.searchsorted(reach, least, "left"))
    if essential == len(order):
        return lists.ids[:0], lists.ids[:0]
    scores = np.zeros(len(lists.ids), np.int64)
    for i in order[essential:]:
        docs, times = lists.decoded(terms[i])
        scores[docs] += weights[i] * stats.shares(times, lists.lengths[docs])
    found = np.flatnonzero(scores)
    own = scores[found]
    for place in range(essential - 1, -1, -1):
        i = order[place]
        if len(found) > k:
            # What the best k have already is a floor for the rest.
            least = max(least, int(np.partition(own, len(own) - k)[-k]))
        live = own + reach[place] >= least
        found, own = found[live], own[live]
        if not len(found):
            break
        block = np.searchsorted(lists.block_last[blocks[i]], found)
        inside = block < len(bounds[i])
        bound = np.where(inside, bounds[i][np.minimum(block, len(bounds[i]) - 1)], 0)
        live = own + bound + (reach[place - 1] if place else 0) >= least
        found, own, block, inside = found[live], own[live], block[live], inside[live]
        wanted = np.unique(block[inside])
        if len(wanted):
            docs, times = lists.decoded(terms[i], wanted)
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            hit = np.flatnonzero(docs[at] == found)
            own[hit] += weights[i] * stats.shares(times[at[hit]], lists.lengths[found[hit]])
    live = own >= least
    return lists.ids[found[live]], own[live]


@dataclass
class Query:
    """The distinct terms of a text, and their numbers in it."""

    number: int
    terms: np.ndarray
    times: np.ndarray


def _queries(numbers: list[int], texts: list[str]) -> list[Query]:
    out = []
    for first, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        hashes, counts = terms_of(data, offsets)
        for i, own in enumerate(np.split(hashes, np.cumsum(counts)[:-1])):
            if len(own):
                out.append(Query(numbers[first + i], *np.unique(own, return_counts=True)))
    return out


def _statistics(index: DataFrame, terms: np.ndarray) -> Statistics:
    """Corpus statistics; ``terms`` are sorted."""
    def holding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, counts in zip(batch.column(0), batch.column(1)):
                words, held = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int32)
                at = np.searchsorted(terms, words)
                at[at == len(terms)] = 0
                hit = terms[at] == words
                yield pa.RecordBatch.from_arrays([pa.array(at[hit]), pa.array(held[hit].astype(np.int64))], ["term", "held"])

    n, total = index.agg(F.sum("n"), F.sum("total")).first()
    df = np.zeros(len(terms), np.int64)
    counts = index.select("terms", "holding").mapInArrow(holding, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    for r in counts.toLocalIterator():
        df[r.term] = r.held
    n, total = n or 0, total or 0
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()]
    return Statistics(n, total, terms, np.array(weights, np.int64))


def _pass(index: DataFrame, queries: list[Query], k: int) -> DataFrame:
    """The best ``k`` documents of each segment task for some queries."""
    stats = _statistics(index, np.unique(np.concatenate([q.terms for q in queries])))
    shared = index.sparkSession.sparkContext.broadcast((stats, queries))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats, queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        own_weights = [stats.weights[np.searchsorted(stats.terms, q.terms)] * q.times for q in queries]
        for batch in batches:
            for r in range(batch.num_rows):
                lists = Lists.read(batch.slice(r, 1).to_pylist()[0])
                for i, q in enumerate(queries):
                    at = np.minimum(np.searchsorted(lists.terms, q.terms), len(lists.terms) - 1)
                    held = (lists.terms[at] == q.terms) & (own_weights[i] > 0)
                    if not held.any():
                        continue
                    ids, scores = best[i]
                    least = int(scores[-1]) if len(scores) == k else 1
                    more = best_of_segment(lists, stats, at[held], own_weights[i][held], k, least)
                    ids, scores = np.concatenate((ids, more[0])), np.concatenate((scores, more[1]))
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q.number for q in queries], sizes)), pa.array(np.concatenate([ids for ids, _ in best])),
                 pa.array(np.concatenate([scores for _, scores in best]))], ["query", "doc_id", "score"])

    return index.drop("n", "total").mapInArrow(search, "query long, doc_id long, score long")


def searched(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``item_id``, ``text``): item_id, rank, doc_id and score.

    Equal scores go by document id.  Queries without a term, or whose terms no
    document has, give no row, and neither do documents scoring 0.  Queries
    equal in both columns are answered once; one id with several texts gives
    the best documents of each.  A document id that occurs twice counts as two documents.

    Queries come to the driver and go to the tasks in parts of bounded size, each a pass over the index.
    """
    spark = index.sparkSession
    numbered = stored(spark, queries.select("item_id", "text").where("text is not null").distinct()
                      .withColumn("query", F.monotonically_increasing_id()), "queries")
    passes, numbers, texts, size = [], [], [], 0

    def finish() -> None:
        own = _queries(numbers, texts)
        if own:
            passes.append(stored(spark, _pass(index, own, k), "best"))

    for r in numbered.select("query", "text").toLocalIterator():
        numbers.append(r["query"])
        texts.append(r["text"])
        size += len(r["text"])
        if size > QUERY_CHARACTERS:
            finish()
            numbers, texts, size = [], [], 0
    finish()
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for p in passes:
        found = found.unionByName(p)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring documents of the whole table for each test item."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    index = stored(spark, indexed(read("documents")), "index")
    return searched(index, read("benchmark"))

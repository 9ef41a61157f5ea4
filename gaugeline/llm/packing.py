"""Packing of documents into training sequences with related neighbours.

Documents that share telling words meet in shards of a few megabytes, wherever
they lie in the input: they are ordered by their two rarest words among those
that could fill a shard, and the order is cut into shards of even size.  An
inverted index of the shard's words answers BM25 queries, with document
frequencies counted over all documents: each seed document asks for its nearest
unused neighbours, which fill its window one after the other.  The document that no longer fits is cut, and its rest opens the next
window as the new seed.  What remains at the end of a shard is cut into
sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.tokens import encoder, tokenizer_text
from gaugeline.llm.words import ranges, text_blocks, word_documents

WINDOW = 4096
#: Most bytes of a shard, and the share of them that shards are meant to have.
SHARD_BYTES, FILL = 2 << 20, 0.75
#: Documents for each shard whose places decide where shards begin.
SAMPLED = 20
#: A word in fewer than one of so many documents weighs as much as one just as frequent.
RARE = 20_000
END = 2
K1, B = 1.2, 0.75
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@dataclass
class Frequencies:
    """Documents that have each word, over all documents; a word that is not listed counts as in ``least`` of them."""

    words: np.ndarray
    counts: np.ndarray
    documents: int
    least: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), self.least)
        own = hashes & ~np.uint64((1 << 20) - 1)
        at = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
        return np.where(self.words[at] == own, self.counts[at], self.least)

    def idf(self, hashes: np.ndarray) -> np.ndarray:
        found = self.of(hashes)
        return np.log(1 + np.maximum(self.documents - found + 0.5, 0) / (found + 0.5))

    def ranks(self, fill: int) -> np.ndarray:
        """For each listed word its rank from the most frequent one, from 1 on; 0 for words in fewer than ``fill`` documents."""
        out = np.empty(len(self.words), np.int64)
        out[np.lexsort((self.words, -self.counts))] = np.arange(len(out)) + 1
        return np.where(self.counts >= fill, out, 0)


def frequencies(docs: DataFrame, definition: str, documents: int) -> Frequencies:
    """Document frequencies of the column ``text``; those of frequent words come to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        found = (words.words(data, offsets) for batch in batches for _, _, data, offsets in text_blocks(batch.column(0)))
        yield from word_documents((hashes, np.repeat(np.arange(len(counts)), counts)) for hashes, counts in found)

    least = max(2, documents // RARE)
    often = docs.select("text").mapInArrow(count, "word long, documents long").groupBy("word").agg(
        F.sum("documents").alias("n")).where(F.col("n") >= least).toPandas()
    words = often["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Frequencies(words[order], often["n"].to_numpy(np.int64)[order], documents, least)


class ShardIndex:
    """Inverted index of a shard's words with BM25 weights.

    ``words`` and ``rows`` name each occurrence, ``idf`` has the weight of each word.
    """

    def __init__(self, words: np.ndarray, rows: np.ndarray, documents: int, idf: np.ndarray) -> None:
        count = max(len(idf), 1)
        length = np.bincount(rows, minlength=documents)
        # A word that occurs once leads to no other document; it only counts in its document's length.
        shared = np.bincount(words, minlength=count)[words] > 1
        pairs, times = np.unique(rows[shared].astype(np.int64) * count + words[shared], return_counts=True)
        row, word = pairs // count, pairs % count
        found = np.bincount(word, minlength=count)
        weight = idf[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[row] / max(length.mean(), 1)))
        self.documents = documents
        self.row_at, self.row_words = np.searchsorted(row, np.arange(documents + 1)), word
        order = np.argsort(word, kind="stable")
        self.word_at = np.concatenate(([0], np.cumsum(found)))
        self.posting_rows, self.posting_weights = row[order], weight[order]

    def nearest(self, seed: int, used: np.ndarray, wanted: int) -> np.ndarray:
        """Unused documents that share words with the seed, best first; every word of the seed counts."""
        words = self.row_words[self.row_at[seed]:self.row_at[seed + 1]]
        hits = ranges(self.word_at[words], self.word_at[words + 1])
        scores = np.bincount(self.posting_rows.take(hits), self.posting_weights.take(hits), self.documents)
        scores[used] = 0
        best = np.argpartition(-scores, wanted)[:wanted] if len(scores) > wanted else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def _order(index: ShardIndex, sizes: np.ndarray) -> Iterator[int]:
    """Documents in the order in which they fill the windows."""
    used = np.zeros(len(sizes), bool)
    filled, first = 0, 0
    while True:
        while first < len(used) and used[first]:
            first += 1
        if first == len(used):
            return
        seed = first
        used[seed] = True
        yield seed
        filled += int(sizes[seed])
        while True:
            room = -filled % WINDOW
            for near in index.nearest(seed, used, 64) if room else ():
                used[near] = True
                yield int(near)
                room -= int(sizes[near])
                filled += int(sizes[near])
                seed = int(near)
                if room <= 0:
                    break
            if room >= 0:  # full to the last id, or no neighbour left: the next unused document is the seed
                break


def pack_shard(ids: np.ndarray, sizes: np.ndarray, index: ShardIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset); ``sizes`` counts each document's ids."""
    total = int(sizes.sum())
    full = total // WINDOW * WINDOW
    borders = list(range(WINDOW, full + 1, WINDOW))
    rest = total - full
    at = full
    for bit in range(WINDOW.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            at += 1 << bit
            borders.append(at)
    place = sequence = begun = 0
    for document in _order(index, sizes):
        start = 0
        while start < sizes[document]:
            length = min(int(sizes[document]) - start, borders[sequence] - place)
            yield document, start, length, sequence, place - begun
            start, place = start + length, place + length
            if place == borders[sequence]:
                sequence, begun = sequence + 1, place


def _places(definition: str, known: Frequencies, fill: int):
    """A function of texts and salts to places in an order in which texts with the same telling words are neighbours.

    A text's two rarest words among those in at least ``fill`` documents decide, then the salt, so no group is indivisible.
    """
    ranks = known.ranks(fill)
    telling = pd.Index(known.words[ranks > 0])
    ranks = np.append(ranks[ranks > 0], 0)  # the last one is that of all other words

    def places(texts: pa.Array, salts: pa.Array) -> np.ndarray:
        words, out = encoder(definition), np.zeros(len(texts), np.int64)
        for first, end, data, offsets in text_blocks(texts):
            hashes, counts = words.words(data, offsets)
            if not len(hashes):
                continue
            rank = ranks[telling.get_indexer(hashes & ~np.uint64((1 << 20) - 1))]
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            best = np.maximum.reduceat(rank, starts)
            second = np.maximum.reduceat(np.where(rank == np.repeat(best, counts[full]), 0, rank), starts)
            out[first + full] = best << 39 | second << 15
        return out | salts.to_numpy(zero_copy_only=False)
    return places


def in_shards(docs: DataFrame, definition: str, known: Frequencies, size: int) -> DataFrame:
    """Add ``shard`` to doc_id and text and bring each shard into one task; ``size`` is the number of bytes of all texts."""
    shards = max(math.ceil(size / (SHARD_BYTES * FILL)), 1)
    places = _places(definition, known, math.ceil(known.documents / shards))
    mark = F.xxhash64("doc_id", "text")
    salt = F.shiftrightunsigned(mark, 49)
    borders = np.zeros(0, np.int64)
    if shards > 1:
        @F.arrow_udf("long")
        def place(texts: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(places(texts, salts))

        every = max(known.documents // (shards * SAMPLED), 1)
        some = docs.where(F.pmod(mark, F.lit(every)) == 0).select(
            place("text", salt).alias("place"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")).toPandas().sort_values("place")
        until = some["size"].to_numpy().cumsum()
        at = np.searchsorted(until, until[-1:] * np.arange(1, shards) / shards)
        borders = some["place"].to_numpy(np.int64)[at]

    @F.arrow_udf("long")
    def shard(texts: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, places(texts, salts), "right") if len(borders) else np.zeros(len(texts), np.int64))

    return docs.withColumn("shard", shard("text", salt)).repartition("shard").sortWithinPartitions("shard", "doc_id", "text")


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one shard at a time, however batches divide them; a shard that grew too large comes in parts."""
    waiting, number, size = [], None, 0
    for batch in batches:
        shards = batch.column(2).to_numpy()
        for first, end in pairwise([0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]):
            part = batch.slice(first, end - first)
            if waiting and len(part) and (shards[first] != number or size >= SHARD_BYTES):
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, size = [], 0
            if len(part):
                waiting.append(part)
                number, size = shards[first], size + part.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def packed(docs: DataFrame, definition: str) -> DataFrame:
    """One row for each piece of each document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its token ids and a closing id, a null text the closing id
    alone.  Every id lies in exactly one piece.  Repeated rows are packed as
    often as they occur; an empty table gives no pieces.  Only the columns
    doc_id and text are used.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    documents, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    known = frequencies(docs, definition, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        sequences = TaskContext.get().partitionId() << 36
        for shard in _whole_shards(batches):
            names = shard["doc_id"].combine_chunks()
            for first, end, data, offsets in text_blocks(shard["text"], SHARD_BYTES):
                ids, counts, keys, number, rows = words.encode(data, offsets)
                sizes = counts + 1
                closed = np.insert(ids, np.cumsum(counts), END).astype("<u4")
                begins = np.cumsum(sizes) - sizes
                pieces = np.array(list(pack_shard(closed, sizes, ShardIndex(number, rows, end - first, known.idf(keys)))), np.int64).T
                document, start, length, sequence, offset = pieces
                at = begins[document] + start
                sums = [zlib.crc32(closed[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(document + first)), *map(pa.array, (start, length, np.array(sums, np.int64), sizes[document],
                                                                          sequence + sequences, offset))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                sequences += int(sequence.max()) + 1

    return in_shards(docs, definition, known, size).mapInArrow(run, PIECES)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packed(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), tokenizer_text())

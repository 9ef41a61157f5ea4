"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

Shingles are runs of five words.  A shingle weighs its count in the document
times the mean inverse document frequency of its words.  Improved consistent
weighted sampling draws ``BANDS * ROWS`` shingles of each text so that two texts
draw the same one with a chance equal to their weighted Jaccard similarity.
Texts that share all draws of a band meet as candidates, and the candidates'
whole texts decide.

Equal texts are collapsed before anything is compared.  A band's texts are
sorted and met in a sliding window, which joins most copies into classes at a
linear cost.  Where a band still holds several classes afterwards, all its texts
of different classes are compared, in blocks that spread over tasks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.components import components, stored, with_hint
from gaugeline.llm.words import Words, hash_words, mix, ranges, shingles, text_blocks, word_documents

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
#: Texts of a band that follow a text in sort order and are compared with it, and how many of them may become candidates.
NEIGHBOURS, PARTNERS = 16, 4
#: Texts and bytes of one block where all texts of a band are compared.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 16 << 20
#: Share of equal draws under which a candidate is not worth reading: 3.7 standard deviations under the threshold.
LEAST_EQUAL = 0.55
#: A word in fewer than one of so many documents counts as rare; all rare words weigh the same.
RARE = 2000


@dataclass
class WordWeights:
    """Inverse document frequencies of the frequent words; there are at most RARE times the mean words of a document."""

    words: np.ndarray
    weights: np.ndarray
    rare: float

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), self.rare, np.float32)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], np.float32(self.rare)).astype(np.float32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this task for each word, in parts of bounded size."""
    found = (hash_words(data, offsets) for batch in batches for _, _, data, offsets in text_blocks(batch.column(0), lower=True))
    yield from word_documents((f.hashes, f.rows) for f in found)


def word_weights(docs: DataFrame, text: str) -> WordWeights:
    """Document frequencies over all documents; only those of frequent words come to the driver."""
    total = docs.count()
    least = max(2, total / RARE)
    counts = docs.select(text).mapInArrow(_word_counts, "word long, documents long")
    often = counts.groupBy("word").agg(F.sum("documents").alias("n")).where(F.col("n") >= least).toPandas()
    words = often["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    rare = max(math.log(max(total, 1) / least), 0.05)
    # The most frequent word weighs half as much as a rare one: less, and a large group of copies would have
    # nothing left in common but its differences.
    idf = np.clip(np.log(max(total, 1) / often["n"].to_numpy(np.float64)), rare / 2, rare)
    return WordWeights(words[order], idf[order].astype(np.float32), rare)


def weighted_shingles(found: Words, weights: WordWeights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: row-and-hash keys in ascending order, weights, and the number for each row."""
    ids, first, counts = shingles(found, WIDTH)
    sums = np.concatenate(([0.0], np.cumsum(weights.of(found.hashes & ~np.uint64((1 << 20) - 1)), dtype=np.float64)))
    room = np.repeat(np.minimum(found.counts, WIDTH), counts)
    idf = (sums[first + room] - sums[first]) / np.maximum(room, 1)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = (row << np.uint64(44)) | (ids >> np.uint64(20))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(starts, len(keys)))
    own = keys[starts]
    # Rounded, so that the same shingle weighs the same wherever it stands.
    weight = np.round(idf[order][starts], 4) * times
    return own, weight.astype(np.float32), np.bincount((own >> np.uint64(44)).astype(np.int64), minlength=len(counts))


class Sampler:
    """Draws of improved consistent weighted sampling, from tables of the distributions that the method needs."""

    def __init__(self, draws: int) -> None:
        rng = np.random.default_rng(20)
        size = 1 << 16
        self.r = rng.gamma(2.0, 1.0, size).astype(np.float32)
        self.beta = rng.random(size, np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, size)).astype(np.float32)
        self.odd = rng.integers(1 << 62, 1 << 63, draws, np.uint64) | np.uint64(1)

    def draw(self, keys: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Rows x draws of 64-bit samples; rows without shingles keep zeros."""
        out = np.zeros((len(counts), len(self.odd)), np.uint64)
        full = np.flatnonzero(counts)
        if not len(full):
            return out
        starts = (np.cumsum(counts) - counts)[full]
        ids = mix(keys & np.uint64((1 << 44) - 1))
        log_w = np.log(weights)
        for k, odd in enumerate(self.odd):
            h = ids * odd
            i = (h >> np.uint64(48)).astype(np.int32)
            r, beta = self.r[i], self.beta[i]
            steps = np.floor(log_w / r + beta)
            score = self.log_c[((h >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.int32)] - r * (steps - beta + 1)
            least = np.minimum.reduceat(score, starts)
            hits = np.flatnonzero(score == np.repeat(least, counts[full]))
            row = np.searchsorted(starts, hits, "right") - 1
            sample = mix(ids[hits] + (steps[hits].astype(np.int64).view(np.uint64) << np.uint64(1)))
            best = np.full(len(full), np.uint64((1 << 64) - 1))
            np.minimum.at(best, row, sample)
            out[full, k] = best
        return out


def _signatures(weights: WordWeights):
    """Turn (doc_id, text_key, text) into (doc_id, text_key, bands, draws)."""
    sampler = Sampler(BANDS * ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2), lower=True):
                keys, weight, counts = weighted_shingles(hash_words(data, offsets), weights)
                draws = sampler.draw(keys, weight, counts)
                bands = np.zeros((len(counts), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(31) + draws[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS),
                                                 pa.array(bands.view(np.int64).ravel()), mask=pa.array(counts == 0))
                short = (draws & np.uint64(0xFFFF)).astype(np.uint16)
                packed = pa.Array.from_buffers(pa.binary(short.shape[1] * 2), len(short), [None, pa.py_buffer(short.tobytes())])
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists, packed.cast(pa.binary())],
                                                 ["doc_id", "text_key", "bands", "draws"])
    return run


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that stand close in a band and share most of their draws.

    The last texts of a batch are met again with the next one.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        table = table.combine_chunks()
        band = table["band"].to_numpy()
        draws = np.frombuffer(b"".join(table["draws"].to_pylist()), np.uint16).reshape(len(band), BANDS * ROWS)
        equal = np.zeros((len(band), NEIGHBOURS), np.float32)
        for d in range(1, min(NEIGHBOURS, len(band) - 1) + 1):
            near = np.flatnonzero(band[d:] == band[:-d])
            equal[near, d - 1] = (draws[near] == draws[near + d]).mean(axis=1)
        best = np.argsort(-equal, axis=1, kind="stable")[:, :PARTNERS]
        left, k = np.nonzero(np.take_along_axis(equal, best, axis=1) >= LEAST_EQUAL)
        keys = table["text_key"].combine_chunks() if isinstance(table["text_key"], pa.ChunkedArray) else table["text_key"]
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(left)), keys.take(pa.array(left + best[left, k] + 1))], ["a", "b"])
        rest = table.slice(max(len(band) - NEIGHBOURS, 0))


def weighted_jaccard(a: pa.Array, b: pa.Array, weights: WordWeights) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two columns of texts, row by row; 0 if neither has a word."""
    out = np.zeros(len(a))
    step = 256
    for at in range(0, len(a), step):
        both = pa.concat_arrays([a.slice(at, step), b.slice(at, step)])
        part = both.take(pa.array(np.arange(len(both)).reshape(2, -1).T.ravel()))
        keys, weight = [], []
        for first, _, data, offsets in text_blocks(part, 1 << 40, lower=True):
            own, w, _ = weighted_shingles(hash_words(data, offsets), weights)
            keys.append(own + (np.uint64(first) << np.uint64(44)))
            weight.append(w)
        keys, weight = np.concatenate(keys), np.concatenate(weight).astype(np.float64)
        pair = (keys >> np.uint64(45)).astype(np.int64)
        ids = (pair.astype(np.uint64) << np.uint64(44)) | (keys & np.uint64((1 << 44) - 1))
        order = np.argsort(ids, kind="stable")
        twice = np.flatnonzero(ids[order][1:] == ids[order][:-1])
        shared = np.minimum(weight[order[twice]], weight[order[twice + 1]])
        rows = len(part) // 2
        common = np.bincount(pair[order[twice]], shared, rows)
        total = np.bincount(pair, weight, rows) - common
        out[at:at + rows] = np.divide(common, total, out=np.zeros(rows), where=total > 0)
    return out


def _between_classes(weights: WordWeights, similarity: float):
    """Links between the texts of two blocks of a band (or of one block) that are in different classes so far."""
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        n, band = len(group), group["band"][0].as_py()
        draws = np.frombuffer(b"".join(group["draws"].to_pylist()), np.uint16).reshape(n, BANDS * ROWS)
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(n, BANDS)
        root = np.unique(np.array([r.hex() for r in group["root"].to_pylist()]), return_inverse=True)[1]
        block, apart = group["block"].to_numpy(), group["i"][0] != group["j"][0]
        keys, weight = [], []
        for first, _, data, offsets in text_blocks(group["text"], lower=True):
            own, w, _ = weighted_shingles(hash_words(data, offsets), weights)
            keys.append(own + (np.uint64(first) << np.uint64(44)))
            weight.append(w)
        keys, weight = np.concatenate(keys), np.concatenate(weight).astype(np.float64)
        row = (keys >> np.uint64(44)).astype(np.int64)
        number = np.unique(keys & np.uint64((1 << 44) - 1), return_inverse=True)[1]
        at, total = np.searchsorted(row, np.arange(n + 1)), np.bincount(row, weight, n)
        mine = np.zeros(int(number.max(initial=0)) + 1)
        left, right = [], []
        for r in range(n - 1):
            near = r + 1 + np.flatnonzero((root[r + 1:] != root[r]) & ((block[r + 1:] != block[r]) == apart))
            near = near[(draws[near] == draws[r]).mean(axis=1) >= LEAST_EQUAL]
            # Texts that share several bands are compared in the first of them.
            near = near[bands[r][np.argmax(bands[near] == bands[r], axis=1)] == band]
            if not len(near):
                continue
            own = slice(at[r], at[r + 1])
            mine[number[own]] = weight[own]
            spots = ranges(at[near], at[near + 1])
            shared = np.bincount(np.repeat(np.arange(len(near)), at[near + 1] - at[near]),
                                 np.minimum(mine[number[spots]], weight[spots]), len(near))
            mine[number[own]] = 0
            near = near[shared >= similarity * (total[near] + total[r] - shared)]
            left += [r] * len(near)
            right += near.tolist()
        names = group["text_key"]
        return pa.table({"a": names.take(pa.array(left, pa.int64())), "b": names.take(pa.array(right, pa.int64()))})
    return run


def _remaining_links(spark: SparkSession, keyed: DataFrame, texts: DataFrame, roots: DataFrame, weights: WordWeights,
                     similarity: float) -> DataFrame:
    """Links that the sliding window left out: between texts of a band with more than one class."""
    placed = texts.select("text_key", "bands", "draws").join(roots, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    met = placed.select("*", F.explode("bands").alias("band"))
    several = met.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most")).where(
        F.col("least") != F.col("most")).where(F.col("n") > PARTNERS + 1).select("band")
    unsure = stored(spark, met.join(several, "band"), "several-classes")
    wanted = stored(spark, unsure.select("text_key").distinct(), "wanted")
    maybe = with_hint(keyed, "text_key", wanted, "met").where("met")
    whole = maybe.join(wanted, "text_key").dropDuplicates(["text_key"]).select("text_key", "text")
    whole = stored(spark, unsure.join(whole, "text_key"), "whole")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int")
    cells = whole.join(whole.groupBy("band").agg(parts.alias("parts")), "band").withColumn(
        "block", F.pmod(F.xxhash64("text_key"), "parts").cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("parts", "other")
    return cells.groupBy("band", "i", "j").applyInArrow(_between_classes(weights, similarity), "a binary, b binary")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: doc_id, class_id, copies, links.

    ``class_id`` is the smallest doc_id of the documents that are linked,
    directly or through others, by equal texts or a weighted Jaccard similarity
    of at least ``similarity``.  ``copies`` counts the documents of equal text
    and ``links`` the other texts that were found similar to this one.  A text
    that is null or empty makes a class of its own; texts without words are
    linked by equality only; repeated rows are copies.  Only the columns doc_id
    and text are used.
    """
    keyed = docs.select("doc_id", F.when(F.length("text") > 0, F.unhex(F.md5("text"))).alias("text_key"), "text")
    weights = word_weights(docs, "text")
    signed = stored(spark, keyed.where("text_key is not null").mapInArrow(
        _signatures(weights), "doc_id long, text_key binary, bands array<long>, draws binary"), "signatures")

    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                           F.first("bands").alias("bands"), F.first("draws").alias("draws"))
    met = texts.select("text_key", "draws", "bands", F.posexplode("bands").alias("k", "band")).select(
        "band", F.element_at("bands", (F.col("k") + 1) % BANDS + 1).alias("near"), "text_key", "draws")
    met = met.repartitionByRange("band", "near", "text_key").sortWithinPartitions("band", "near", "text_key")
    pairs = met.mapInArrow(_candidates, "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = stored(spark, pairs.distinct(), "pairs")

    used = stored(spark, pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), "used")
    maybe = with_hint(keyed, "text_key", used, "met").where("met")
    wanted = stored(spark, maybe.join(used, "text_key").dropDuplicates(["text_key"]).select("text_key", "text"), "texts")
    side = lambda name: wanted.select(F.col("text_key").alias(name), F.col("text").alias(f"text_{name}"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = weighted_jaccard(batch.column("text_a"), batch.column("text_b"), weights) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(same))

    links = stored(spark, pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(verified, "a binary, b binary"), "similar")
    roots = stored(spark, components(spark, links).withColumnRenamed("node", "text_key"), "roots")
    more = stored(spark, _remaining_links(spark, keyed, texts, roots, weights, similarity), "more")
    if not more.isEmpty():
        roots = components(spark, roots.select(F.col("text_key").alias("a"), F.col("root").alias("b")).union(more)).withColumnRenamed(
            "node", "text_key")
        links = links.union(more)
    degree = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("links"))
    known = texts.select("text_key", "first_id", "copies").join(roots, "text_key", "left").join(degree, "text_key", "left")
    known = known.withColumn("root", F.coalesce("root", "text_key"))
    least = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = known.join(least, "root").select("text_key", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    alone = keyed.where("text_key is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("copies"),
                                                   F.lit(0).cast("long").alias("links"))
    return signed.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id", "copies", "links").union(alone)


def first_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: of each class the one with the smallest doc_id, once."""
    classes = stored(spark, near_duplicate_classes(spark, docs).select("doc_id", "class_id"), "classes")
    often = classes.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("class_id").alias("class_id"))
    touched = stored(spark, often.where("n > 1 or class_id <> doc_id"), "touched")
    # Only documents that may have to go are moved; most of the texts stay where they are.
    told = with_hint(docs, "doc_id", touched, "_touched")
    repeated = touched.where("class_id = doc_id").select("doc_id")
    unsure = told.where("_touched").drop("_touched")
    once = unsure.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return told.where("not _touched").drop("_touched").union(
        unsure.join(touched.select("doc_id"), "doc_id", "left_anti").select(docs.columns)).union(once.select(docs.columns))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark, spark.read.parquet(os.path.join(data_dir, "documents.parquet")))

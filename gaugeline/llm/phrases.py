"""Collocations of each language: phrases of two to four words that occur together more often than apart.

A phrase's score compares its count with the counts of its two parts, at the cut
where that looks worst.  Phrases grow from their beginnings, best first: the
count of a beginning bounds the score of everything that starts with it, since
no continuation occurs more often.  A round extends all beginnings whose bound
reaches a cutoff, in one pass over the words for each length, and settles every
phrase scoring at least that cutoff, including whether a longer phrase makes it
redundant.  If a language then has fewer surviving phrases than wanted, the next
round takes a lower cutoff; beginnings below the last cutoff are never extended.

Texts are turned once into numbered words.  Sets of frequent words and of
beginnings reach the tasks as bit maps of fixed size, which may let a few
further phrases be counted but never lose one; all joins are exact.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.components import stored
from gaugeline.llm.words import FOLD, distinct, give_back, hash_spans, mix, ranges, spans_of, text_blocks

#: Fewest occurrences of a phrase, the most words in it, and the phrases wanted for each language.
FEWEST, LONGEST, WANTED = 30, 4, 2000
#: A phrase is redundant if a longer one has this percentage of its occurrences.
COVERED = 80
UNKNOWN = "und"
MAP_BITS = 26
#: Words that are counted together before they leave a task.
TOGETHER = 1 << 19

WORDS = "lang string, codes binary, words binary, names array<string>"


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


BREAKS, BLANKS = _bytes(".,;:!?\n\x0b\x0c\r"), _bytes(" \t")


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language in a block: places in its word list from 1 on, 0 where no phrase may cross."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for first, end, data, offsets in text_blocks(batch.column(1), 1 << 20):
            starts, ends = spans_of(~(BREAKS | BLANKS)[data], offsets)
            if not len(starts):
                continue
            row = np.searchsorted(offsets, starts, "right") - 1
            piece = np.cumsum(BREAKS[data])[starts]
            hashes = hash_spans(data, starts, ends)
            own_langs, lang_of = np.unique(langs[first:end], return_inverse=True)
            for number, lang in enumerate(own_langs):
                own = np.flatnonzero(lang_of[row] == number)
                if not len(own):
                    continue
                salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
                words, at, code = distinct(hashes[own])
                apart = (np.diff(row[own], prepend=-1) != 0) | (np.diff(piece[own], prepend=-1) != 0)
                codes = np.zeros(len(own) + int(apart.sum()), np.int32)
                codes[np.arange(len(own)) + np.cumsum(apart)] = code + 1
                at = own[at]
                sizes = ends[at] - starts[at]
                names = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                                                    pa.py_buffer(FOLD[data[ranges(starts[at], ends[at])]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([codes.tobytes()]), pa.array([mix(words ^ salt).tobytes()]),
                     pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), names)], ["lang", "codes", "words", "names"])
    give_back()


def numbered_words(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The words of all texts, folded from A-Z to a-z, in blocks of one language each; a null language is ``und``."""
    return docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).mapInArrow(_numbered, WORDS)


def _values(cell: pa.Scalar, kind: type) -> np.ndarray:
    """Numbers of a binary value, where they lie in the batch."""
    return np.frombuffer(cell.as_buffer(), kind)


# ------------------------------------------------------------------ sets of phrases as bit maps

def _turned(words: list[np.ndarray]) -> np.ndarray:
    """A phrase's number, from its words' hashes."""
    out = words[0]
    for i, w in enumerate(words[1:], 1):
        by = np.uint64(17 * i)
        out = out ^ ((w << by) | (w >> (np.uint64(64) - by)))
    return out


def _place(words: list[str]) -> Column:
    """The bit of a phrase in a map: the upper bits of the same number as in ``_turned``."""
    turn = lambda w, by: F.shiftleft(w, by).bitwiseOR(F.shiftrightunsigned(w, 64 - by)) if by else F.col(w)
    number = reduce(Column.bitwiseXOR, [turn(w, 17 * i) for i, w in enumerate(words)])
    return F.shiftrightunsigned(number, 64 - MAP_BITS)


def bit_map(phrases: DataFrame, words: list[str]) -> np.ndarray:
    """A map of fixed size (8 MB) with a bit for each phrase."""
    bits = phrases.select(_place(words).alias("p")).groupBy(F.expr("p div 32768").cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("p") % 32768).alias("bits"))
    out = np.zeros((1 << MAP_BITS) // 32768 * 4096, np.uint8)
    for r in bits.toLocalIterator():
        out[r.part * 4096:(r.part + 1) * 4096] = np.frombuffer(r.bits, np.uint8)
    return out


def _held(bits: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    at = _turned(words) >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


# ------------------------------------------------------------------ counting

def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences of each word: w1, lang and n."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, own = (_values(batch.column(c)[i], k) for c, k in ((1, np.int32), (2, np.int64)))
                n = np.bincount(codes, minlength=len(own) + 1)[1:]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.repeat(batch.column(0)[i], len(own)), pa.array(n)], ["w1", "lang", "n"])
    one = words.select("lang", "codes", "words").mapInArrow(count, "w1 long, lang string, n long")
    return one.groupBy("w1", "lang").agg(F.sum("n").alias("n"))


def phrase_counts(words: DataFrame, length: int, frequent: np.ndarray, begun: np.ndarray | None = None,
                  whole: bool = False) -> DataFrame:
    """Phrases of ``length`` words with at least ``FEWEST`` occurrences: w1, w2, ... and n.

    Only phrases whose shorter parts, words for a pair and pairs for longer
    ones, are in ``frequent``; of these only such that begin or end with a phrase of
    ``begun``, or with ``whole`` are themselves in it.
    """
    names = [f"w{i + 1}" for i in range(length)]
    shared = words.sparkSession.sparkContext.broadcast((frequent, begun))

    def found(codes: np.ndarray, own: np.ndarray) -> np.ndarray:
        """One column for each phrase, its words below each other."""
        frequent, begun = shared.value
        h = np.concatenate((np.zeros(1, np.uint64), own))[codes]
        if len(h) < length:
            return np.zeros((length, 0), np.uint64)
        windows = np.lib.stride_tricks.sliding_window_view(h, length).T
        part = 1 if length == 2 else 2
        spans = np.lib.stride_tricks.sliding_window_view(h, part).T
        sure = (spans != 0).all(axis=0) & _held(frequent, list(spans))
        count = len(h) - length + 1
        at = np.flatnonzero(np.logical_and.reduce([sure[i:i + count] for i in range(length - part + 1)]))
        w = windows[:, at]
        if begun is not None:
            w = w[:, _held(begun, list(w)) if whole else _held(begun, list(w[:-1])) | _held(begun, list(w[1:]))]
        return w

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            w = np.concatenate(waiting, axis=1)
            number = w[0]
            for x in w[1:]:
                number = mix(number) + x
            _, at, which = distinct(number)
            return pa.RecordBatch.from_arrays([*(pa.array(x[at].view(np.int64)) for x in w), pa.array(np.bincount(which))], [*names, "n"])

        for batch in batches:
            for i in range(batch.num_rows):
                waiting.append(found(_values(batch.column(0)[i], np.int32), _values(batch.column(1)[i], np.uint64)))
                size += waiting[-1].shape[1]
                if size > TOGETHER:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()
        give_back()

    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    one = words.select("codes", "words").mapInArrow(count, schema)
    return one.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


# ------------------------------------------------------------------ scores

def _ratio(a: str | Column, rest: Column) -> Column:
    """floor(2000000 * a / rest) without overflow."""
    a = F.col(a) if isinstance(a, str) else a
    return F.call_function("div", F.lit(2_000_000).cast("decimal(18,0)") * a.cast("decimal(19,0)"), rest.cast("decimal(20,0)"))


def _with_counts(phrases: DataFrame, counts: DataFrame, words: list[str], into: str) -> DataFrame:
    """Add the count of a part of each phrase, null where it was not counted."""
    own = [f"w{i + 1}" for i in range(len(words))]
    part = counts.select(*[F.col(o).alias(w) for o, w in zip(own, words)], F.col("n").alias(into))
    return phrases.join(part, words, "left")


def scored(phrases: DataFrame, shorter: list[DataFrame]) -> DataFrame:
    """Add ``lang``, ``first`` (count of the first word), ``score``, ``l`` and ``r`` to phrases with exact counts.

    ``shorter`` holds the counts of single words, pairs and so on.  A cut with an
    uncounted part is left out and makes ``open`` true.
    """
    words = [c for c in phrases.columns if c != "n"]
    p = phrases.join(shorter[0].select("w1", "lang"), "w1")
    for k in range(1, len(words)):
        p = _with_counts(p, shorter[k - 1], words[:k], f"l{k}")
        p = _with_counts(p, shorter[len(words) - k - 1], words[k:], f"r{k}")
    cut = lambda k: F.when(F.col(f"l{k}").isNotNull() & F.col(f"r{k}").isNotNull(), F.struct(
        _ratio("n", F.col(f"l{k}") + F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    cuts = [cut(k) for k in range(1, len(words))]
    missing = reduce(Column.__or__, [c.isNull() for c in cuts])
    return (p.withColumn("_worst", F.array_min(F.array(*cuts))).withColumn("open", missing)
            .select("lang", *words, "n", F.col("l1").alias("first"), "_worst.score", "_worst.l", "_worst.r", "open"))


def _not_redundant(phrases: DataFrame, longer: DataFrame | None) -> DataFrame:
    """Phrases without a longer one that has most of their occurrences; one more word is enough to look at."""
    if longer is None:
        return phrases
    words = [c for c in longer.columns if c.startswith("w")]
    own = words[:-1]
    inside = lambda part: longer.select(*[F.col(w).alias(o) for w, o in zip(part, own)], F.col("n").alias("most"))
    most = inside(words[:-1]).unionByName(inside(words[1:])).groupBy(*own).agg(F.max("most").alias("most"))
    return phrases.join(most, own, "left").where(F.coalesce(100 * F.col("most") < COVERED * F.col("n"), F.lit(True))).drop("most")


def collocations(docs: DataFrame, wanted: int = WANTED, depth: int | None = None) -> DataFrame:
    """The best ``wanted`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the worst cut,
    ``n`` all words of the language.  Equal scores go by ``a``, then by the phrase's
    bytes.  A null text counts as empty, a null language as ``und``; repeated documents
    count as often as they occur.  A language without frequent phrases gives no row.
    ``depth`` is the number of pairs that set the first round's cutoff.
    """
    spark = docs.sparkSession
    words = stored(spark, numbered_words(docs), "words")
    singles = stored(spark, word_counts(words), "singles")
    often = singles.where(F.col("n") >= FEWEST)
    pairs = stored(spark, phrase_counts(words, 2, bit_map(often, ["w1"])), "pairs")
    scored_pairs = stored(spark, scored(pairs, [singles]), "scored-pairs")
    frequent = bit_map(pairs, ["w1", "w2"])
    depth = depth or 2 * wanted
    while True:
        found, settled = _round(words, [often, pairs], scored_pairs, frequent, wanted, depth)
        if settled:
            return _named(found, words, singles, wanted)
        depth *= 8


def _round(words: DataFrame, counts: list[DataFrame], scored_pairs: DataFrame, frequent: np.ndarray, wanted: int,
           depth: int) -> tuple[DataFrame, bool]:
    """Surviving phrases at or above a cutoff for each language, and whether every language has enough of them."""
    spark = words.sparkSession
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    ranked = scored_pairs.select("lang", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= depth)
    cutoffs = stored(spark, ranked.groupBy("lang").agg(F.when(F.count("*") < depth, 0).otherwise(F.min("score")).alias("cutoff")), "cutoffs")
    reach = lambda p: p.join(cutoffs, "lang").where(_ratio("n", F.col("first") + F.col("n")) >= F.col("cutoff"))
    counts, by_length = list(counts), [scored_pairs]
    for length in range(3, LONGEST + 1):
        own = [f"w{i + 1}" for i in range(length - 1)]
        longer = stored(spark, phrase_counts(words, length, frequent, bit_map(reach(by_length[-1]), own)), "phrases")
        values = stored(spark, scored(longer, counts), "scored")
        # The end of a phrase may have been no promising beginning itself; such ends are counted now.
        ends = values.join(cutoffs, "lang").where("open and score >= cutoff").select(*[F.col(f"w{i + 2}").alias(o) for i, o in enumerate(own)])
        if length > 3 and ends.limit(1).count():
            missing = phrase_counts(words, length - 1, frequent, bit_map(ends, own), whole=True)
            counts[-1] = stored(spark, counts[-1].unionByName(missing).dropDuplicates(own), "phrases")
            values = stored(spark, scored(longer, counts), "scored")
        counts.append(longer)
        by_length.append(values)
    columns = [f"w{i + 1}" for i in range(LONGEST)]
    kept = []
    for values, longer in zip(by_length, [*counts[2:], None]):
        p = _not_redundant(values.join(cutoffs, "lang").where("score >= cutoff"), longer)
        kept.append(p.select("lang", *[F.col(c) if c in p.columns else F.lit(None).cast("long").alias(c) for c in columns],
                             "n", "l", "r", "score"))
    found = stored(spark, reduce(DataFrame.unionByName, kept), "found")
    enough = found.groupBy("lang").agg(F.count("*").alias("found"))
    open_ones = cutoffs.where("cutoff > 0").join(enough, "lang", "left").where(F.coalesce("found", F.lit(0)) < wanted)
    return found, open_ones.limit(1).count() == 0


def _named(found: DataFrame, words: DataFrame, singles: DataFrame, wanted: int) -> DataFrame:
    """The best phrases as texts, with their ranks."""
    spark = words.sparkSession
    order = [F.desc("score"), F.desc("a")]
    top = found.withColumnRenamed("n", "a").withColumn("_rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
    top = stored(spark, top.where(F.col("_rank") <= wanted).withColumn("id", F.monotonically_increasing_id()), "top")
    columns = [f"w{i + 1}" for i in range(LONGEST)]
    each = top.select("id", F.posexplode(F.array(*columns)).alias("at", "w1")).where("w1 is not null")
    shared = spark.sparkContext.broadcast(bit_map(each, ["w1"]))

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = _values(batch.column(0)[i], np.uint64)
                at = np.flatnonzero(_held(shared.value, [own]))
                yield pa.RecordBatch.from_arrays([pa.array(own[at].view(np.int64)), batch.column(1)[i].values.take(pa.array(at))], ["w1", "name"])

    named = words.select("words", "names").mapInArrow(names, "w1 long, name string").distinct()
    phrases = each.join(named, "w1").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("p"))
    phrases = phrases.select("id", F.array_join(F.col("p.name"), " ").alias("phrase"))
    totals = singles.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (top.join(phrases, "id").join(totals, "lang").withColumn("rank", rank).where(F.col("rank") <= wanted)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of each language in all documents."""
    return collocations(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))

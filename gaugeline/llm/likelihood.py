"""Pseudo-likelihood of documents under a small masked language model.

A network sees the three words on either side of a masked word and predicts it.
The sum of the logarithms of these conditional probabilities scores a text: odd
word order, noise and foreign matter score low for each word.

Frequent words are tokens of their own, the more of them the more text there is;
the others share tokens by their ending and length, and such a word has the part
of its token's probability that its own count has in the token's.  The network is trained where the documents lie:
every task goes on training from the same start with its own text, and the mean
of all tasks' weights is the model.  Training predicts every word of every
document once, and word counts cover every document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.components import stored
from gaugeline.llm.nets import Adam
from gaugeline.llm.words import FOLD, Words, distinct, hash_words, text_blocks

SIDE = 3
SHARED = 64
#: Tokens stand in as many groups as a group has tokens: so many for up to WORDS words of text, more for more.
GROUPS, WORDS = 40, 4_000_000
#: Words whose own counts are kept; the rarer ones count as the mean of those that share their token.
KNOWN = 1 << 20
EMBEDDING, HIDDEN = 12, 32
#: Learning rates of the rounds of training; each round predicts its part of all words.
RATES = (0.003, 0.001)
BATCH = 2048
#: Words that are scored at once: their logits fit a processor's cache.
SCORED = 1 << 13
#: Weight sets whose mean one task takes.
TOGETHER = 32


def shared_token(data: np.ndarray, words: Words, which: np.ndarray) -> np.ndarray:
    """Number of the token that rare words share: by last byte and length."""
    last = FOLD[data[words.ends[which] - 1]].astype(np.int64) % 16
    size = words.ends[which] - words.starts[which]
    return last * 4 + np.digitize(size, (5, 8, 12))


def group_count(words: int) -> int:
    """Groups of tokens for a number of words of text; the tokens grow with its cube root."""
    return max(GROUPS, round(GROUPS * (words / WORDS) ** (1 / 6)))


@dataclass
class Vocabulary:
    """Tokens: 0 is the border of a text, then the shared tokens, then the frequent words.

    ``words`` are the hashes of the words with known counts, in order, ``shares``
    the logarithms of their parts of their tokens; ``rest`` has those of other words by token.
    """

    groups: int
    words: np.ndarray
    tokens: np.ndarray
    shares: np.ndarray
    rest: np.ndarray

    def look_up(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The token of each word, and the logarithm of the word's part of it."""
        keys, first, number = distinct(words.hashes)
        out = 1 + shared_token(data, words, first)
        shares = self.rest[out]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
            known = self.words[at] == keys
            out, shares = np.where(known, self.tokens[at], out), np.where(known, self.shares[at], shares)
        return out[number], shares[number]

    def encode(self, data: np.ndarray, words: Words) -> np.ndarray:
        return self.look_up(data, words)[0]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of this task's words, in parts of bounded size."""
    keys, shared, counts = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(shared), pa.array(counts)], ["word", "shared", "n"])

    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0), 4 << 20):
            found = hash_words(data, offsets)
            own, first, number = distinct(found.hashes)
            every = np.concatenate((keys, own))
            codes = np.concatenate((shared, shared_token(data, found, first)))
            times = np.concatenate((counts, np.bincount(number, minlength=len(own))))
            keys, at, number = np.unique(every, return_index=True, return_inverse=True)
            shared, counts = codes[at], np.bincount(number, times, len(keys)).astype(np.int64)
            if len(keys) > 2_000_000:
                yield part()
                keys, shared, counts = keys[:0], shared[:0], counts[:0]
    if len(keys):
        yield part()


def vocabulary(spark: SparkSession, docs: DataFrame) -> Vocabulary:
    """The tokens of all documents' words, and the words' parts of the tokens that they share."""
    counts = docs.select("text").mapInArrow(_counts, "word long, shared long, n long").groupBy("word").agg(
        F.min("shared").alias("shared"), F.sum("n").alias("n"))
    counts = stored(spark, counts, "words")
    least, room = 1, KNOWN
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        room -= r.words
        if room < 0:
            least = r.n + 1
            break
    # As Arrow batches, whatever the session's settings: a million rows as Python objects would fill the driver.
    words, shared, n = (c.to_numpy() for c in counts.where(F.col("n") >= least).toArrow().columns)
    words, n = words.view(np.uint64), n.astype(np.float64)
    number, total = np.zeros(SHARED), np.zeros(SHARED)
    for r in counts.groupBy("shared").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        number[r.shared], total[r.shared] = r.words, r.n
    groups = group_count(int(total.sum()))
    own = np.lexsort((words, -n))[:groups * groups - SHARED - 1]
    others = np.maximum(number - np.bincount(shared, minlength=SHARED), 0)
    mean = np.where(others > 0, (total - np.bincount(shared, n, SHARED)) / np.maximum(others, 1), 1)
    total = np.maximum(total - np.bincount(shared[own], n[own], SHARED), 1)
    tokens, shares = 1 + shared, np.log(n / total[shared])
    tokens[own], shares[own] = 1 + SHARED + np.arange(len(own)), 0
    rest = np.zeros(1 + SHARED)
    rest[1:] = np.log(mean / total)
    order = np.argsort(words)
    return Vocabulary(groups, words[order], tokens[order].astype(np.int32), shares[order].astype(np.float32), rest)


def contexts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The tokens on either side of each word, nearest first; 0 beyond the text."""
    rows = len(counts)
    place = np.arange(len(tokens)) + np.repeat(np.arange(rows) + 1, counts) * SIDE
    padded = np.zeros(len(tokens) + (rows + 1) * SIDE, tokens.dtype)
    padded[place] = tokens
    return np.stack([padded[place + d] for k in range(1, SIDE + 1) for d in (-k, k)], axis=1)


def shares_of(logits: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place; logits are bounded so that their exponentials stay finite."""
    np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
    logits /= (logits @ np.ones(logits.shape[1], np.float32))[:, None]
    return logits


class MaskedNet:
    """Embeds both sides, and predicts first the word's group and then the word in its group."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def fresh(cls, groups: int, seed: int = 11) -> MaskedNet:
        rng = np.random.default_rng(seed)
        draw = lambda *size: (rng.standard_normal(size) * 0.1).astype(np.float32)
        return cls({"embedding": draw(groups * groups, EMBEDDING), "in": draw(2 * SIDE * EMBEDDING, HIDDEN), "in_base": draw(HIDDEN),
                    "group": draw(HIDDEN, groups), "group_base": draw(groups), "word": draw(groups, HIDDEN, groups), "word_base": draw(groups, groups)})

    def packed(self) -> bytes:
        return b"".join(self.weights[k].astype("<f4").tobytes() for k in sorted(self.weights))

    @classmethod
    def unpacked(cls, data: bytes, groups: int) -> MaskedNet:
        net, at = cls.fresh(groups), 0
        for k in sorted(net.weights):
            old = net.weights[k]
            net.weights[k] = np.frombuffer(data, "<f4", old.size, at).reshape(old.shape).copy()
            at += old.nbytes
        return net

    def hidden(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.weights["embedding"].take(context, axis=0).reshape(len(context), -1)
        return x, np.tanh(x @ self.weights["in"] + self.weights["in_base"])

    def by_group(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """An order of tokens by their groups; in that order their groups, their places in these and each group's rows."""
        groups = len(self.weights["group_base"])
        order = np.argsort((tokens // groups).astype(np.uint16), kind="stable")
        group, word = np.divmod(tokens[order], groups)
        at = np.searchsorted(group, np.arange(groups + 1))
        return order, group, word, [(g, slice(at[g], at[g + 1])) for g in np.flatnonzero(np.diff(at))]

    def word_logits(self, h: np.ndarray, rows: list[tuple[int, slice]]) -> np.ndarray:
        """Logits of the words in each row's own group."""
        logits = np.empty((len(h), len(self.weights["group_base"])), np.float32)
        for g, part in rows:
            np.matmul(h[part], self.weights["word"][g], out=logits[part])
            logits[part] += self.weights["word_base"][g]
        return logits

    def log_probabilities(self, context: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The logarithm of each token's probability between its neighbours."""
        out = np.empty(len(tokens), np.float64)
        w, ones = self.weights, np.ones(len(self.weights["group_base"]), np.float32)
        for i in range(0, len(tokens), SCORED):
            order, group, word, rows = self.by_group(tokens[i:i + SCORED])
            h, every = self.hidden(context[i:i + SCORED][order])[1], np.arange(len(order))
            total = np.zeros(len(order))
            for logits, own in ((h @ w["group"] + w["group_base"], group), (self.word_logits(h, rows), word)):
                total += logits[every, own]
                total -= np.log(np.exp(logits, out=logits) @ ones)
            out[i + order] = total
        return out

    def slopes(self, context: np.ndarray, tokens: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-probability."""
        w, n = self.weights, len(tokens)
        order, group, word, rows = self.by_group(tokens)
        context, every = context[order], np.arange(n)
        x, h = self.hidden(context)
        error = shares_of(h @ w["group"] + w["group_base"])
        error[every, group] -= 1
        error /= n
        ones = np.ones(n, np.float32)
        out = {"group": h.T @ error, "group_base": ones @ error, "word": np.zeros_like(w["word"]), "word_base": np.zeros_like(w["word_base"])}
        to_hidden = error @ w["group"].T
        error = shares_of(self.word_logits(h, rows))
        error[every, word] -= 1
        error /= n
        for g, part in rows:
            np.matmul(h[part].T, error[part], out=out["word"][g])
            out["word_base"][g] = ones[part] @ error[part]
            to_hidden[part] += error[part] @ w["word"][g].T
        back = to_hidden * (1 - h * h)
        around = context.T.astype(np.int64).ravel()
        columns = (w["in"] @ back.T).reshape(2 * SIDE, EMBEDDING, n).transpose(1, 0, 2).reshape(EMBEDDING, -1)
        embedding = np.stack([np.bincount(around, column, len(w["embedding"])) for column in columns], axis=1)
        out |= {"in": (back.T @ x).T, "in_base": ones @ back, "embedding": embedding.astype(np.float32)}
        return out


def _trained(start: bytes, words: Vocabulary, turn: int):
    """Train on from ``start`` with the words of this task whose turn it is; one row of weights for each task that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = MaskedNet.unpacked(start, words.groups)
        adam, seen, waiting = Adam(net.weights, RATES[turn]), 0, []
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                found = hash_words(data, offsets)
                tokens = words.encode(data, found)
                own = np.arange(turn, len(tokens), len(RATES))
                waiting.append((contexts(tokens, found.counts)[own], tokens[own]))
                if sum(len(t) for _, t in waiting) >= BATCH:
                    context, tokens = map(np.concatenate, zip(*waiting))
                    whole = len(tokens) // BATCH * BATCH
                    for i in range(0, whole, BATCH):
                        adam.step(net.slopes(context[i:i + BATCH], tokens[i:i + BATCH]))
                    seen, waiting = seen + whole, [(context[whole:], tokens[whole:])]
        if waiting and sum(len(t) for _, t in waiting):
            context, tokens = map(np.concatenate, zip(*waiting))
            adam.step(net.slopes(context, tokens))
            seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([float(seen)]),
                                              pa.array([net.packed()], pa.binary())], ["part", "words", "weights"])
    return run


def _mean(rows: pa.Table) -> pa.Table:
    """The mean of weight sets, each counting by the words that it has seen."""
    total, seen = 0.0, 0.0
    for part, words, weights in zip(*(rows[c].to_pylist() for c in ("part", "words", "weights"))):
        total, seen = total + np.frombuffer(weights, "<f4").astype(np.float64) * words, seen + words
    return pa.table({"part": pa.array([part // TOGETHER], pa.int64()), "words": [seen], "weights": pa.array([(total / seen).astype("<f4").tobytes()], pa.binary())})


def trained_net(spark: SparkSession, docs: DataFrame, words: Vocabulary, sample: int = 400) -> MaskedNet:
    """A first network from ``sample`` documents of up to 20,000 characters, then training on all words in rounds, each in all tasks with averaging."""
    rows = docs.where(F.length("text").between(1, 20_000)).select(F.xxhash64("text").alias("h"), "text").orderBy("h").limit(sample)
    net = MaskedNet.fresh(words.groups)
    texts = [r.text for r in rows.collect()]
    adam = Adam(net.weights, 0.01)
    if texts:
        data, offsets = next((d, o) for _, _, d, o in text_blocks(pa.array(texts), 1 << 60))
        found = hash_words(data, offsets)
        tokens = words.encode(data, found)
        around, rng = contexts(tokens, found.counts), np.random.default_rng(1)
        for _ in range(300 if len(tokens) else 0):
            own = rng.integers(0, len(tokens), BATCH)
            adam.step(net.slopes(around[own], tokens[own]))
    for turn in range(len(RATES)):
        start = net.packed()
        sets = stored(spark, docs.select("text").mapInArrow(_trained(start, words, turn), "part long, words double, weights binary"), "weights")
        count = sets.count()
        while count > 1:
            sets = stored(spark, sets.withColumn("own", F.floor(F.col("part") / TOGETHER)).groupBy("own").applyInArrow(
                _mean, "part long, words double, weights binary"), "weights")
            count = sets.count()
        last = sets.first()
        net = MaskedNet.unpacked(last.weights, words.groups) if last else net
    return net


def pseudo_likelihood(text: Column, net: MaskedNet, words: Vocabulary) -> Column:
    """A struct of ``words``, the number of words of a whole text, and ``log_likelihood``, the sum over them.

    Both are 0 for a text that is null, empty or without words.
    """
    packed = net.packed()

    @F.arrow_udf("struct<words:long,log_likelihood:double>")
    def score(texts: pa.Array) -> pa.Array:
        own = MaskedNet.unpacked(packed, words.groups)
        sizes, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, end, data, offsets in text_blocks(texts):
            found = hash_words(data, offsets)
            tokens, shares = words.look_up(data, found)
            logs = own.log_probabilities(contexts(tokens, found.counts), tokens) + shares
            sizes[first:end], sums[first:end] = found.counts, np.bincount(found.rows, logs, len(found.counts))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums)], ["words", "log_likelihood"])
    return score(text)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every whole document, in all and for each word."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    words = vocabulary(spark, docs)
    net = trained_net(spark, docs, words)
    scored = docs.select("doc_id", pseudo_likelihood(F.col("text"), net, words).alias("s"))
    return scored.select("doc_id", "s.words", "s.log_likelihood", (F.col("s.log_likelihood") / F.nullif(F.col("s.words"), F.lit(0))).alias("mean_log_likelihood"))

"""Toxicity of whole texts by a bidirectional gated recurrent network with attention pooling.

Words are read in overlapping windows.  A word enters as a learnt embedding of
its hash, an embedding of its character pairs, and how much more often it
occurs in toxic than in other training texts.  Two gated recurrent layers read
the window from either side, attention weighs their states, and the pooled
state gives the window's score.  A text scores as its most toxic window.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.nets import Adam, sigmoid
from gaugeline.llm.words import Words, distinct, hash_words, mix, ranges, text_blocks

LENGTH, STRIDE = 32, 16
HIDDEN = 8
WORD_ROWS, PAIR_ROWS, SIZE = 4096, 1024, 4
INPUT = 2 * SIZE + 1
#: A word tells something about toxicity only if so many training texts have it.
LEAST_TEXTS = 8


@dataclass
class WordInputs:
    """Distinct words of a block: rows of the two embedding tables and the log-odds of each."""

    word: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray
    odds: np.ndarray


@dataclass
class ToxicityNet:
    weights: dict[str, np.ndarray]
    known: np.ndarray
    odds: np.ndarray
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))

    def inputs(self, data: np.ndarray, words: Words) -> tuple[WordInputs, np.ndarray]:
        keys, first, number = distinct(words.hashes)
        at = np.minimum(np.searchsorted(self.known, keys), max(len(self.known) - 1, 0))
        odds = np.where(self.known[at] == keys, self.odds[at], 0) if len(self.known) else np.zeros(len(keys))
        starts, ends = words.starts[first], words.ends[first]
        spots = ranges(starts, np.maximum(ends - 1, starts + 1))
        after = np.minimum(spots + 1, len(data) - 1)
        pairs = ((data[spots] | 32).astype(np.int64) * 31 + (data[after] | 32)) % PAIR_ROWS
        sizes = np.maximum(ends - 1 - starts, 1)
        return WordInputs((mix(keys) % np.uint64(WORD_ROWS)).astype(np.int64), pairs, np.cumsum(sizes) - sizes,
                          odds.astype(np.float32)), number

    def embedded(self, x: WordInputs) -> np.ndarray:
        w = self.weights
        sizes = np.diff(np.append(x.pair_at, len(x.pairs)))[:, None]
        letters = np.add.reduceat(w["pairs"][x.pairs], x.pair_at, axis=0) / sizes if len(sizes) else np.zeros((0, SIZE), np.float32)
        return np.concatenate((w["words"][x.word], letters, x.odds[:, None]), axis=1).astype(np.float32)

    def read(self, gates: np.ndarray, windows: np.ndarray, live: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States of one direction, windows x LENGTH x HIDDEN; ``keep`` collects what the slopes need."""
        u = self.weights["u_" + side]
        out = np.empty((*windows.shape, HIDDEN), np.float32)
        h = np.zeros((len(windows), HIDDEN), np.float32)
        for t in range(LENGTH) if side == "left" else range(LENGTH - 1, -1, -1):
            x, own = gates[windows[:, t]], h @ u
            zr = sigmoid(x[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN:] + r * own[:, 2 * HIDDEN:])
            before, h = h, (n + z * (h - n)) * live[:, t, None]
            out[:, t] = h
            if keep is not None:
                keep.append((t, before, z, r, n, own[:, 2 * HIDDEN:]))
        return out

    def pooled(self, states: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        e = states @ self.weights["attend"] + (live - 1) * 1e4
        a = np.exp(e - e.max(axis=1, keepdims=True)) * live
        a /= np.maximum(a.sum(axis=1, keepdims=True), 1e-9)
        return a, np.einsum("bt,bth->bh", a, states)

    def window_scores(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the sigmoid of all windows, and their number for each row."""
        x, number = self.inputs(data, words)
        windows, live, counts = cut_windows(words, number, len(x.word))
        embedded = np.concatenate((self.embedded(x), np.zeros((1, INPUT), np.float32)))
        gates = {s: embedded @ self.weights["w_" + s] + self.weights["b_" + s] for s in ("left", "right")}
        out = np.empty(len(windows), np.float32)
        for i in range(0, len(windows), 1024):
            part, on = windows[i:i + 1024], live[i:i + 1024]
            states = np.concatenate([self.read(gates[s], part, on, s) for s in ("left", "right")], axis=2)
            out[i:i + 1024] = self.pooled(states, on)[1] @ self.weights["out"] + self.weights["base"][0]
        return out, counts

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        out = np.empty(len(texts))
        for first, end, data, offsets in text_blocks(texts):
            scores, counts = self.window_scores(data, hash_words(data, offsets))
            out[first:end] = np.maximum.reduceat(scores, np.cumsum(counts) - counts)
        return out

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.text_scores(texts) * self.scale[0] + self.scale[1])


def cut_windows(words: Words, number: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of word numbers, which places hold a word, and the number of windows for each row.

    The last window ends with the text; missing words are ``blank``.
    """
    sizes = words.counts
    counts = np.maximum(-(-(sizes - LENGTH) // STRIDE), 0) + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    k = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(k * STRIDE, np.maximum(sizes[row] - LENGTH, 0))
    live = (start[:, None] + np.arange(LENGTH)) < sizes[row, None]
    at = (words.firsts[row] + start)[:, None] + np.arange(LENGTH)
    padded = np.append(number, np.full(LENGTH, blank))
    return np.where(live, padded[np.minimum(at, len(padded) - 1)], blank), live.astype(np.float32), counts


def _slopes(net: ToxicityNet, x: WordInputs, windows: np.ndarray, live: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss of the windows' scores."""
    w, kept = net.weights, {"left": [], "right": []}
    embedded = np.concatenate((net.embedded(x), np.zeros((1, INPUT), np.float32)))
    states = np.concatenate([net.read(embedded @ w["w_" + s] + w["b_" + s], windows, live, s, kept[s]) for s in kept], axis=2)
    a, pooled = net.pooled(states, live)
    error = (sigmoid(pooled @ w["out"] + w["base"][0]) - label) / len(label)
    out = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
    to_pooled = error[:, None] * w["out"]
    to_a = np.einsum("bh,bth->bt", to_pooled, states)
    to_e = a * (to_a - (a * to_a).sum(axis=1, keepdims=True))
    out["attend"] = np.einsum("bt,bth->h", to_e, states)
    to_states = a[:, :, None] * to_pooled[:, None] + to_e[:, :, None] * w["attend"]
    to_input = np.zeros_like(embedded)
    for s, part in (("left", slice(0, HIDDEN)), ("right", slice(HIDDEN, 2 * HIDDEN))):
        u, own = w["u_" + s], np.zeros_like(w["u_" + s])
        gates = np.zeros((len(embedded), 3 * HIDDEN), np.float32)
        carried = np.zeros((len(label), HIDDEN), np.float32)
        for t, before, z, r, n, held in reversed(kept[s]):
            d = (to_states[:, t, part] + carried) * live[:, t, None]
            dn = d * (1 - z) * (1 - n * n)
            dz, dr = d * (before - n) * z * (1 - z), dn * held * r * (1 - r)
            inner = np.concatenate((dz, dr, dn * r), axis=1)
            own += before.T @ inner
            carried = d * z + inner @ u.T
            np.add.at(gates, windows[:, t], np.concatenate((dz, dr, dn), axis=1))
        out |= {"u_" + s: own, "w_" + s: embedded.T @ gates, "b_" + s: gates.sum(axis=0)}
        to_input += gates @ w["w_" + s].T
    out["words"], out["pairs"] = np.zeros_like(w["words"]), np.zeros_like(w["pairs"])
    np.add.at(out["words"], x.word, to_input[:-1, :SIZE])
    sizes = np.diff(np.append(x.pair_at, len(x.pairs)))
    np.add.at(out["pairs"], x.pairs, np.repeat(to_input[:-1, SIZE:2 * SIZE] / sizes[:, None], sizes, axis=0))
    return out


def _word_odds(words: Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that a text with the word is toxic, against all texts; few occurrences count less."""
    keys, _, number = distinct(words.hashes)
    pairs = np.unique(words.rows.astype(np.int64) * max(len(keys), 1) + number)
    row, word = np.divmod(pairs, max(len(keys), 1))
    bad = np.bincount(word, toxic[row], len(keys))
    good = np.bincount(word, minlength=len(keys)) - bad
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / (len(toxic) - toxic.sum() + 1))
    often = bad + good >= LEAST_TEXTS
    return keys[often], (odds * np.minimum((bad + good) / 30, 1) / 3)[often]


def train_toxicity_net(texts: list[str], toxic: list[int], steps: int = 400, seed: int = 5) -> ToxicityNet:
    """Fit the network on labelled whole texts.

    A text's label is learnt on its window with the most telling words; texts
    that are not toxic also teach with windows drawn at random.
    """
    rng = np.random.default_rng(seed)
    label = np.array(toxic, np.float64)
    data, offsets = next((d, o) for _, _, d, o in text_blocks(pa.array(texts, pa.large_string()), 1 << 60))
    words = hash_words(data, offsets)
    draw = lambda *size: (rng.standard_normal(size) * 0.3).astype(np.float32)
    weights = {"words": draw(WORD_ROWS, SIZE) * 0.3, "pairs": draw(PAIR_ROWS, SIZE) * 0.3, "attend": draw(2 * HIDDEN),
               "out": draw(2 * HIDDEN), "base": np.full(1, -1.0, np.float32)}
    for s in ("left", "right"):
        weights |= {"w_" + s: draw(INPUT, 3 * HIDDEN), "u_" + s: draw(HIDDEN, 3 * HIDDEN), "b_" + s: np.zeros(3 * HIDDEN, np.float32)}
    net, adam = ToxicityNet(weights, *_word_odds(words, label)), Adam(weights, 0.01)
    x, number = net.inputs(data, words)
    windows, live, counts = cut_windows(words, number, len(x.word))
    odds = np.append(x.odds, 0)
    telling = np.maximum(odds[windows], 0).sum(axis=1)
    firsts = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(counts)), counts)
    best = np.lexsort((-telling, row))[firsts]
    bad, good = np.flatnonzero(label > 0), np.flatnonzero(label == 0)
    for step in range(steps if len(bad) and len(good) else 0):
        adam.rate = 0.01 * (1 - step / steps) + 0.0005
        others = rng.choice(good, 96)
        chosen = np.concatenate((best[rng.choice(bad, 64)], best[others[:48]], (firsts + rng.integers(0, counts))[others[48:]]))
        block = windows[chosen]
        block[-24:] = block[-24:, :1]  # one word over and over, as in menus and noise, is not toxic either
        used, at = np.unique(block, return_inverse=True)
        used = used[used < len(x.word)]
        sizes = np.diff(np.append(x.pair_at, len(x.pairs)))[used]
        part = WordInputs(x.word[used], x.pairs[ranges(x.pair_at[used], x.pair_at[used] + sizes)], np.cumsum(sizes) - sizes, x.odds[used])
        adam.step(_slopes(net, part, at.reshape(len(chosen), LENGTH), live[chosen], (np.arange(160) < 64).astype(np.float32)))
    scores = np.maximum.reduceat(net.window_scores(data, words)[0], firsts).astype(np.float64)
    net.scale = _calibrated(scores, label)
    return net


def _calibrated(scores: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slope and base of the logistic curve from text scores to the share of toxic texts."""
    at = np.array([1.0, 0.0])
    x = np.stack((scores, np.ones(len(scores))), axis=1)
    for _ in range(50):
        p = sigmoid(x @ at)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        at -= np.clip(np.linalg.solve(bend, x.T @ (p - label) + 1e-2 * (at - [1.0, 0.0])), -1, 1)
    return at


def sample_labelled(docs: DataFrame, labels: DataFrame, allowed: Column, for_each: int = 1000, longest: int = 20_000) -> list[tuple[str, int]]:
    """Up to ``for_each`` toxic and as many other whole texts, chosen by a hash of their ids.

    Texts of more than ``longest`` characters are not used to fit the network.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.where(allowed & (F.length("text") <= longest)).select("doc_id")
    chosen = usable.join(known, "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= for_each)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("toxic", "place").select("text", "toxic")
    return [(r.text, r.toxic) for r in rows.collect()]


def toxicity(text: Column, net: ToxicityNet | None) -> Column:
    """Score from 0 to 1 of a whole text; a null text counts as empty.  Without a network, which means without labels, it is 0."""
    if net is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.predict(texts), pa.float64())
    return score(text)


def held_out() -> Column:
    """A quarter of the documents, by their ids, whose labels training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole document; from a score of 0.3 on it is predicted toxic."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    docs = read("documents")
    sample = sample_labelled(docs, read("labels"), ~held_out())
    net = train_toxicity_net(*map(list, zip(*sample))) if sample else None
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), net).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))

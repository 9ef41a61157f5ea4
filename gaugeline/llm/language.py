"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over windows of fixed
length, each filter keeps its maximum in the window, and a softmax layer turns
the maxima into languages.  Windows cover the whole text; a document gets the
language with the highest mean probability over its windows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.nets import Adam, softmax
from gaugeline.llm.words import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
EMBEDDING = 8
UNKNOWN = "und"


@dataclass
class LanguageNet:
    """``filters`` has one column for each filter; filters of smaller widths end in zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """The filters' values: windows x positions x filters.

        Every ``width``-th position starts a row of one plain matrix, so no patch is copied.
        """
        n, width = windows.size, max(WIDTHS)
        x = np.zeros((n + 2 * width, EMBEDDING), np.float32)
        np.take(self.embedding, windows.ravel(), axis=0, out=x[:n])
        out = np.empty((n, self.filters.shape[1]), np.float32)
        for k in range(width):
            rows = len(out[k::width])
            out[k::width] = x[k:k + rows * width].reshape(rows, -1) @ self.filters
        return out.reshape(*windows.shape, -1)[:, :WINDOW - width + 1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), 64):
            top = self.responses(windows[i:i + 64]).max(axis=1)
            out[i:i + 64] = softmax(np.maximum(top + self.bias, 0) @ self.out + self.out_bias)
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language and its mean probability for each text."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.float64)
        for first, end, data, offsets in text_blocks(texts):
            windows, counts = cut_windows(data, offsets)
            sums = np.add.reduceat(self.probabilities(windows), np.cumsum(counts) - counts, axis=0)
            mean = sums / counts[:, None]
            best[first:end], score[first:end] = mean.argmax(axis=1), mean.max(axis=1)
        return best, np.minimum(score, 1.0)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over every row's bytes and their number for each row, one at least.

    The last window of a longer text ends with the text; a shorter text is filled up with blanks.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    row = np.repeat(np.arange(len(sizes)), counts)
    k = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[row] + np.minimum(k * WINDOW, np.maximum(sizes[row] - WINDOW, 0))
    padded = np.concatenate((data, np.full(WINDOW, 32, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    short = np.flatnonzero(sizes[row] < WINDOW)
    if len(short):
        windows[short] = np.where(np.arange(WINDOW) < sizes[row[short], None], windows[short], 32)
    return windows, counts


def train_language_net(texts: list[str], languages: list[str], steps: int = 600, batch: int = 64, seed: int = 7) -> LanguageNet:
    """Fit the network on windows drawn evenly from the languages of labelled texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    code = np.array([names.index(x) for x in languages])
    rows = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    width = max(WIDTHS)
    draw = lambda *size: (rng.standard_normal(size) * 0.3).astype(np.float32)
    count = FILTERS * len(WIDTHS)
    live = np.repeat(np.arange(width)[:, None] < np.repeat(WIDTHS, FILTERS)[None], EMBEDDING, axis=0)
    weights = {"embedding": draw(256, EMBEDDING), "filters": draw(width * EMBEDDING, count) * live,
               "bias": np.zeros(count, np.float32), "out": draw(count, len(names)), "out_bias": np.zeros(len(names), np.float32)}
    net, adam = LanguageNet(names, **weights), Adam(weights, 0.01)
    by_language = [np.flatnonzero(code == k) for k in range(len(names))]
    for step in range(steps):
        adam.rate = 0.01 * (1 - step / steps) + 0.0005
        own = np.arange(batch) % len(names)
        windows = np.full((batch, WINDOW), 32, np.uint8)
        for i, k in enumerate(own):
            row = rows[rng.choice(by_language[k])]
            at = rng.integers(0, max(len(row) - WINDOW, 0) + 1)
            size = rng.choice((WINDOW, WINDOW, 64, 16))
            part = row[at:at + size]
            windows[i, :len(part)] = part
        maps = net.responses(windows)
        where = maps.argmax(axis=1)
        raw = np.take_along_axis(maps, where[:, None], axis=1)[:, 0] + net.bias
        hidden = np.maximum(raw, 0)
        error = softmax(hidden @ net.out + net.out_bias)
        error[np.arange(batch), own] -= 1
        error /= batch
        back = (error @ net.out.T) * (raw > 0)
        places = where[:, :, None] + np.arange(width)
        under = net.embedding[windows[np.arange(batch)[:, None, None], places]].reshape(batch, count, -1)
        slopes = {"out": hidden.T @ error, "out_bias": error.sum(0), "bias": back.sum(0),
                  "filters": np.einsum("bfs,bf->sf", under, back) * live, "embedding": np.zeros_like(net.embedding)}
        to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(batch, count, width, EMBEDDING)
        np.add.at(slopes["embedding"], windows[np.arange(batch)[:, None, None], places], to_bytes)
        adam.step(slopes)
    return net


def sample_labelled(docs: DataFrame, allowed: Column, for_each: int = 1000, piece: int = 1024) -> list[tuple[str, str]]:
    """Pieces of up to ``for_each`` documents of each language, chosen by a hash of their ids: (text, language).

    Up to 1000, Spark drops further rows before it moves any, so a frequent language is no burden for one task.
    """
    text = F.col("text")
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length(text) - piece, F.lit(0)) + 1) + 1
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "piece")
    known = docs.where(allowed & F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    chosen = known.select("doc_id", "lang", F.substring(text, at, F.lit(piece)).alias("piece")).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= for_each)
    return [(r.piece, r.lang) for r in chosen.select("piece", "lang").orderBy("lang", "place").collect()]


def predicted_language(text: Column, net: LanguageNet | None) -> Column:
    """A struct of ``lang`` and ``score`` for a whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there was nothing to learn from (``net`` is None).
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = net.predict(texts)
        names = pa.array(net.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def fitted_net(docs: DataFrame, allowed: Column) -> LanguageNet | None:
    sample = sample_labelled(docs, allowed)
    return train_language_net(*map(list, zip(*sample))) if sample else None


def held_out() -> Column:
    """A fifth of the documents, by their ids, that training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every whole document, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    net = fitted_net(docs, ~held_out())
    return docs.select("doc_id", held_out().alias("held_out"), predicted_language(F.col("text"), net).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")

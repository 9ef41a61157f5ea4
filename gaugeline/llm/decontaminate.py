"""Test items that leaked into training documents, by BM25 retrieval with block-max pruning.

An inverted index holds the test items.  Every passage of every document is a
query, and all items above a share of their own best score are retrieved.  The
score of an item is the BM25 weight of its words that the passage has, divided
by the weight of all its words.

Most passages are given up by bounds, as in the published WAND and MaxScore
methods: first by the largest weight of each word in any item, then by its
largest weight in a block of items; the rest are scored exactly.  Retrieved
items count when the passage also holds their question and their answer; one
changed word hides neither.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.words import Words, hash_words, mix, ranges, text_blocks

K1, B = 1.2, 0.75
#: Share of an item's own BM25 weight that a passage must reach.
LEAST_SCORE = 0.7
#: Share of the question's and of the answer's words that the passage must hold, apart from one changed word.
OVERLAP = 0.8
#: Items of one block, and of one index; more items make more indexes.
BLOCK, ITEMS = 8, 20_000
SHORTEST = 64
#: Share of the threshold that words which many items have may reach together before they count in the first bound.
COMMON = 0.7
FOUND = "item_id long, score double, question_overlap double, answer_overlap double"


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence or line is its answer; the answer of a single sentence is empty."""
    parts = re.split(r"(?<=[.!?])\s+|\n+", text.strip())
    return text.strip()[:len(text.strip()) - len(parts[-1])] or text, parts[-1] if len(parts) > 1 else ""


def _words(texts: Sequence[str]) -> Words:
    blocks = [hash_words(data, offsets) for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), 1 << 40, lower=True)]
    return blocks[0]


class ItemIndex:
    """Inverted index of test items; ``weights`` are shares of an item's own score."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids = np.array(ids, np.int64)
        found = _words(texts)
        self.words, number = np.unique(found.hashes, return_inverse=True)
        count = len(self.words)
        pairs, times = np.unique(number * len(ids) + found.rows, return_counts=True)
        word, item = pairs // len(ids), pairs % len(ids)
        holding = np.bincount(word, minlength=count)
        idf = np.log(1 + (len(ids) - holding + 0.5) / (holding + 0.5))
        length = np.maximum(found.counts, 1)
        weight = idf[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[item] / length.mean()))
        weight /= np.bincount(item, weight, len(ids))[item]
        self.item, self.weight = item, weight
        self.at = np.searchsorted(word, np.arange(count + 1))

        # Words in many items are left to the exact score as long as no item can owe them half of the threshold.
        owed, self.telling = np.zeros(len(ids)), np.ones(count, bool)
        for w in np.argsort(-holding, kind="stable"):
            own = slice(self.at[w], self.at[w + 1])
            if (owed[item[own]] + weight[own]).max() > LEAST_SCORE * COMMON:
                break
            owed[item[own]] += weight[own]
            self.telling[w] = False
        self.owed = owed.max()
        blocks = -(-len(ids) // BLOCK)
        self.most = np.maximum.reduceat(weight, self.at[:-1]) if count else weight
        self.block_owed = np.maximum.reduceat(owed, np.arange(blocks) * BLOCK)
        keys, where = np.unique(word * blocks + item // BLOCK, return_index=True)
        self.block_of, self.block_most = keys % blocks, np.maximum.reduceat(weight, where) if count else weight
        self.block_at = np.searchsorted(keys // blocks, np.arange(count + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.words[self.telling] >> np.uint64(44)).astype(np.int64)] = True

        self.size = max(SHORTEST, 2 * int(found.counts.max(initial=0)))
        parts = [question_and_answer(t) for t in texts]
        self.parts = []
        for side in zip(*parts):
            own = _words(side)
            self.parts.append(np.split(own.hashes, np.cumsum(own.counts)[:-1]))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The index's word numbers of the hashes that it has."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.unique(at[self.words[at] == hashes])

    def passages(self, found: Words) -> Iterator[tuple[int, int, int]]:
        """(row, first word, end word) of the passages that both bounds leave; passages overlap by half."""
        hits = np.flatnonzero(self.maybe[(found.hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.words, found.hashes[hits]), len(self.words) - 1)
        sure = (self.words[at] == found.hashes[hits]) & self.telling[at]
        hits, at = hits[sure], at[sure]
        if not len(hits):
            return
        half = self.size // 2
        row = np.searchsorted(found.firsts, hits, "right") - 1
        # A passage is two cells of half its size: its own and the next one.
        steps = len(found.hashes) // half + 3
        cell = row * steps + (hits - found.firsts[row]) // half + 1
        cell, at = np.divmod(np.unique(cell * len(self.words) + at), len(self.words))
        cells, number = np.unique(cell, return_inverse=True)
        begin = np.union1d(cells, cells[cells % steps > 1] - 1)
        own, after = np.searchsorted(cells, begin), np.searchsorted(cells, begin + 1)
        has_own, has_after = np.isin(begin, cells), np.isin(begin + 1, cells)

        def bounds(of_cells: np.ndarray) -> np.ndarray:
            padded = np.concatenate((of_cells, np.zeros((1, of_cells.shape[1]))))
            return padded[np.where(has_own, own, -1)] + padded[np.where(has_after, after, -1)]

        live = bounds(np.bincount(number, self.most[at], len(cells))[:, None])[:, 0] + self.owed >= LEAST_SCORE
        blocks = len(self.block_owed)
        spots = ranges(self.block_at[at], self.block_at[at + 1])
        number = np.repeat(number, self.block_at[at + 1] - self.block_at[at])
        of_blocks = np.bincount(number * blocks + self.block_of[spots], self.block_most[spots], len(cells) * blocks)
        live &= (bounds(of_blocks.reshape(-1, blocks)) + self.block_owed >= LEAST_SCORE).any(axis=1)
        for r, k in zip(*(x.tolist() for x in np.divmod(begin[live], steps))):
            first = int(found.firsts[r]) + (k - 1) * half
            yield r, first, min(first + self.size, int(found.firsts[r + 1]))

    def retrieve(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All items at or above the threshold for a passage's words, and their scores."""
        words = self.numbers(hashes)
        spots = ranges(self.at[words], self.at[words + 1])
        scores = np.bincount(self.item[spots], self.weight[spots], len(self.ids))
        items = np.flatnonzero(scores >= LEAST_SCORE - 1e-9)
        return items, scores[items]

    def matches(self, texts: pa.Array) -> dict[int, list[tuple[int, float, float, float]]]:
        """For each row with leaks: (item, score, question overlap, answer overlap), the best passage of each item."""
        out: dict[int, list] = {}
        for start, _, data, offsets in text_blocks(texts, lower=True):
            found = hash_words(data, offsets)
            best: dict[tuple[int, int], tuple] = {}
            for row, first, end in self.passages(found):
                own = found.hashes[first:end]
                items, scores = self.retrieve(own)
                for item, score in zip(items.tolist(), scores.tolist()):
                    question, answer = (p[item] for p in self.parts)
                    in_pairs, alone = _held_in_pairs(question, own), np.isin(answer, own)
                    # A changed word can take one neighbour with it where words count in pairs.
                    if _enough(in_pairs, 2) and _enough(alone, 1) and (alone.any() or not len(alone)):
                        sides = (float(x.mean()) if len(x) else 1.0 for x in (in_pairs, alone))
                        best[row, item] = max(best.get((row, item), (0.0,)), (min(score, 1.0), *sides))
            for (row, item), values in sorted(best.items()):
                out.setdefault(start + row, []).append((int(self.ids[item]), *values))
        return out


def _held_in_pairs(wanted: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which words of a text a passage has together with the word before or after; a single word stands alone."""
    if len(wanted) < 2:
        return np.isin(wanted, held)
    pairs = np.isin(_pairs(wanted), _pairs(held))
    return np.append(pairs, False) | np.insert(pairs, 0, False)


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1]) + words[1:]


def _enough(held: np.ndarray, changed: int) -> bool:
    """Whether a passage holds a part but for ``changed`` words or a small share."""
    return len(held) - int(held.sum()) <= max(changed, (1 - OVERLAP) * len(held) + 1e-9)


def item_indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes of all items (item_id, text); items without a word are left out.

    Test sets are small and come to the driver part by part; each index holds a bounded number of items.
    """
    rows = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").rlike(r"[\p{L}\p{N}]"))
    out, part = [], []
    for r in rows.orderBy("item_id", "text").toLocalIterator():
        part.append(r)
        if len(part) == ITEMS:
            out.append(ItemIndex(*map(list, zip(*part))))
            part = []
    return out + ([ItemIndex(*map(list, zip(*part)))] if part else [])


def leaks(text: Column, indexes: list[ItemIndex]) -> Column:
    """The test items that a whole text holds, as an array of item_id, score, question_overlap and answer_overlap.

    Empty for a null or empty text and for an empty test set; an item that
    occurs several times is listed once.
    """
    kind = f"array<struct<{FOUND.replace(' ', ':').replace(',:', ',')}>>"
    if not indexes:
        return F.array().cast(kind)

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for index in indexes:
            for row, found in index.matches(texts).items():
                rows[row] += [dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), x)) for x in found]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                                  ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])))
    return find(text)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and test item that it holds."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    found = read("documents").select("doc_id", leaks(F.col("text"), item_indexes(read("benchmark"))).alias("found"))
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")

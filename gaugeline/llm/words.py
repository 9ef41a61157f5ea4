"""Vectorised word hashing of Arrow text columns.

Text operators that run in Arrow batches need every word of every text, but not
as Python strings.  ``text_blocks`` cuts a batch into row ranges of bounded
byte size and ``hash_words`` turns such a range into arrays: one 64-bit hash,
one byte span and one row number for each word.

A word is a run of letters and digits.  Bytes outside ASCII belong to words,
except the general, Latin-1 and CJK punctuation blocks.  Upper-case ASCII
letters are folded while hashing; pass lower-cased text to fold the others.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _folded() -> np.ndarray:
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A"):ord("Z") + 1] += 32
    return fold


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first:last + 1] = True
    return table


FOLD = _folded()
WORD_BYTES = _word_bytes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    h ^= h >> np.uint64(33)
    return h


BYTE_CODES = mix(FOLD.astype(np.uint64) + np.uint64(1))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES) * 9 // 8
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of consecutive rows: ``row`` is ascending, ``counts`` has one entry for each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def give_back() -> None:
    """Return freed memory to the system; idle workers would otherwise keep it next to their executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_blocks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES, lower: bool = False
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of row ranges of about ``max_bytes``; a longer text comes alone.

    A null text counts as empty.  With ``lower`` the bytes are those of the lower-cased texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64, len(texts) + 1, 8 * texts.offset)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        if lower:
            yield first, end, *next(text_blocks(pc.utf8_lower(texts.slice(first, end - first)), 1 << 60))[2:]
        else:
            yield first, end, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    if offsets[-1] - offsets[0] > max_bytes:
        give_back()


def _without_punctuation(data: np.ndarray, inside: np.ndarray) -> None:
    for lead, seconds, size in ((0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3), (0xC2, tuple(range(0x80, 0xC0)), 2)):
        at = np.flatnonzero(data == lead)
        at = at[at + size <= len(data)]
        at = at[np.isin(data[at + 1], seconds)] if len(at) else at
        for k in range(size):
            inside[at + k] = False


def spans_of(inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a row's border, nor goes on behind a byte marked in ``cuts``."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    if cuts is not None:
        edge[1:n + 1] = cuts
    edge[offsets] = True
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.empty(n, bool)
    after[n - 1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, ASCII letters folded; equal bytes hash alike at every place."""
    up, down = _POWERS.get(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    terms = BYTE_CODES[data]
    terms *= up[:len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = WORD_BYTES[data]
    _without_punctuation(data, inside)
    starts, ends = spans_of(inside, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(hash_spans(data, starts, ends), starts, ends, counts)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the index of the first of each, and the number of each hash among them.

    Sorting the upper bits together with the index is several times faster than
    an index sort; should two hashes differ in their lower bits only, the plain way is taken.
    """
    low = np.uint64((1 << 20) - 1)
    if 0 < len(hashes) < 1 << 20:
        packed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        order = (packed & low).astype(np.int64)
        ordered = hashes[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        if not (new[1:] & (packed[1:] & ~low == packed[:-1] & ~low)).any():
            number = np.empty(len(hashes), np.int64)
            number[order] = np.cumsum(new) - 1
            return ordered[new], order[new], number
    return np.unique(hashes, return_index=True, return_inverse=True)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges in a row."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives to this single word."""
    raw = np.frombuffer(word.encode(), np.uint8)
    return int(hash_spans(raw, np.array([0]), np.array([len(raw)]))[0])


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a row, their first words' indices, and the count for each row.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    h = words.hashes
    counts = np.where(words.counts >= width, words.counts - width + 1, np.minimum(words.counts, 1))
    first = np.repeat(words.firsts[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    padded = np.concatenate((h, np.zeros(width, np.uint64)))
    room = np.repeat(np.minimum(words.counts, width), counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        longer = out * np.uint64(_ODD) + padded[first + k]
        out = np.where(room > k, longer, out)
    return mix(out), first, counts


def word_documents(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Documents that have each word, from blocks of word hashes and their rows, in parts of bounded size.

    Words are told apart by the upper 44 bits of their hashes.
    """
    low = np.uint64((1 << 20) - 1)
    waiting, size = [], 0

    def part() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "documents"])

    for hashes, rows in blocks:
        order = np.sort((hashes & ~low) | (rows.astype(np.uint64) & low))
        own = order[np.concatenate(([True], order[1:] != order[:-1]))] if len(order) else order
        waiting.append(own & ~low)
        size += len(own)
        if size > 2_000_000:
            yield part()
            waiting, size = [], 0
    if size:
        yield part()

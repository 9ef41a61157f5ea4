"""Token ids of whole Arrow columns, encoding each distinct word only once.

The tokenizer splits at white space and where a letter meets punctuation before
it merges anything, so a text's ids are its words' ids in a row.  Words are
hashed, looked up in a table that a worker keeps between batches, and only new
ones go through the tokenizer.
"""

from __future__ import annotations

import os
from itertools import chain
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from gaugeline.llm.words import distinct, hash_spans, spans_of

#: Places for words and for their ids in a worker's table.
SLOTS, ROOM = 1 << 21, 1 << 23
#: Bytes of text that are hashed at a time.
PART_BYTES = 1 << 18


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's definition, to be sent to the workers; by default that in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Ids of words by their hashes; when its store is full it starts anew.

    A word lies in one of two places side by side, so that words seldom drive each other out.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # Kinds of bytes: 0 blank, 1 letter, 2 mark, 3 other.
        self.kinds = np.full(256, 3, np.uint8)
        self.kinds[33:127] = 2
        self.kinds[48:58] = 3
        self.kinds[65:91] = self.kinds[97:123] = 1
        self.kinds[[9, 10, 13, 32]] = 0
        self.kinds = self.kinds.tobytes()
        # Byte-level vocabularies write each byte as a character: itself where it prints, else one from 256 on.
        prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in prints]
        self.letters = {b: 256 + k for k, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.direct = bool(suffix)
        self.direct = all(self._ids([w.encode()])[0].tolist() == self.tokenizer.encode(w, add_special_tokens=False).ids
                          for w in ("the", "quickly", "straße", "año", "où", "жизнь", "東京"))
        self.id_type = np.min_scalar_type(len(self.last))
        self._clear()

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words, and their number for each word.

        Words of lower-case letters only need no splitting and go straight to the
        merges, all at once; ids that end a word tell them apart.
        """
        texts = [raw.decode("utf-8", "replace") for raw in words]
        plain = np.array([self.direct and w.isalpha() and (w.isascii() or w == w.lower() and is_normalized("NFC", w)) for w in texts], bool)
        spelt = " ".join([w if w.isascii() else raw.decode("latin-1").translate(self.letters)
                          for w, raw, own in zip(texts, words, plain.tolist()) if own])
        merged = np.array(self.merges.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(self.last[merged]) + 1
        if len(ends) != plain.sum():
            plain[:], merged, ends = False, merged[:0], ends[:0]
        others = [e.ids for e in self.tokenizer.encode_batch_fast(
            [w for w, own in zip(texts, plain.tolist()) if not own], add_special_tokens=False)]
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), list(map(len, others))
        of_plain = np.repeat(plain, sizes)
        ids = np.empty(len(of_plain), np.int64)
        ids[of_plain], ids[~of_plain] = merged, list(chain.from_iterable(others))
        return ids, sizes

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int32)
        self.size = np.zeros(SLOTS, np.int32)
        self.store = np.zeros(ROOM, self.id_type)
        self.end = 0

    def _spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data.tobytes()
        kinds = np.frombuffer(text.translate(self.kinds), np.uint8)
        if b"<|" in text:  # a special token must stay whole
            return spans_of(kinds != 0, offsets)
        cuts = np.zeros(len(data), bool)
        cuts[:-1] = (kinds[:-1] == 1) & (kinds[1:] == 2)
        return spans_of(kinds != 0, offsets, cuts)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the rows' words, and the number of words in each row."""
        starts, ends = self._spans(data, offsets)
        return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the rows and their number for each row; the distinct words' hashes, and each word's number among them and row."""
        parts, first = [], 0
        while first < len(offsets) - 1:
            end = max(int(np.searchsorted(offsets, offsets[first] + PART_BYTES, "right")) - 1, first + 1)
            own, begin = data[offsets[first]:offsets[end]], offsets[first]
            starts, ends = self._spans(own, offsets[first:end + 1] - begin)
            parts.append((hash_spans(own, starts, ends), starts + begin, ends + begin))
            first = end
        hashes, starts, ends = map(np.concatenate, zip(*parts))
        keys, firsts, number = distinct(hashes)
        at, size, store = self._stored(keys, data, starts[firsts], ends[firsts])
        ids, done = [], 0
        for part, *_ in parts:
            words = number[done:done + len(part)]
            sizes = size.take(words)
            until = np.cumsum(sizes)
            ids.append(store.take(np.repeat(at.take(words) - (until - sizes), sizes) + np.arange(until[-1] if len(until) else 0)))
            done += len(part)
        of_row = np.searchsorted(starts, offsets)
        row_ends = np.concatenate(([0], np.cumsum(size[number])))[of_row]
        return np.concatenate(ids), np.diff(row_ends), keys, number, np.repeat(np.arange(len(offsets) - 1), np.diff(of_row))

    def _stored(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of distinct words begin, their number, and the store that has them; new words are encoded."""
        slot = (keys >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)
        slot ^= self.keys[slot] != keys
        at, size = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64)
        new = np.flatnonzero((self.keys[slot] != keys) | (size == 0))
        if not len(new):
            return at, size, self.store
        text = data.tobytes().lower()
        flat, size[new] = self._ids([text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        flat = flat.astype(self.id_type)
        at[new] = self.end + np.cumsum(size[new]) - size[new]
        if self.end + len(flat) > ROOM:
            store = np.concatenate((self.store[:self.end], flat))
            self._clear()
            return at, size, store
        self.store[self.end:self.end + len(flat)] = flat
        self.end += len(flat)
        slot = slot[new] ^ 1
        slot ^= self.size[slot] > 0
        for _ in range(2):  # of new words with the same place the last one has it, the one before goes beside it
            self.keys[slot], self.at[slot], self.size[slot] = keys[new], at[new], size[new]
            lost = self.keys[slot] != keys[new]
            new, slot = new[lost], slot[lost] ^ 1
        return at, size, self.store


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]

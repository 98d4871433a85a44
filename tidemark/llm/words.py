"""Words of many texts at once, as hashes taken from their bytes without one Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np

from tidemark.llm.batches import ragged

# Bytes whose running sums are held at a time. A longer word makes a stretch of its own.
STRETCH = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def alphabet(separators: bytes, fold_case: bool = False) -> bytes:
    """A table that maps separators to 0, with ``fold_case`` also A-Z to a-z, and leaves other bytes as they are."""
    every = bytes(range(256))
    table = every.lower() if fold_case else every
    return bytes(0 if b in separators else t or _NUL for b, t in zip(every, table, strict=True))


# NUL would read as a separator, so texts' own NULs stand as a byte that UTF-8 never has.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_NUL = 0xFF


class Words(NamedTuple):
    """Words of several texts: byte borders in ``data``, hashes, and the texts' borders among the words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return _grow(_BASE, STRETCH), _grow(_INVERSE, STRETCH)


def _grow(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread what sets hashes apart over all of their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def find_words(texts: list[bytes], letters: bytes) -> Words:
    """All words of the texts with a 64-bit hash each, in order.

    A word's hash is the difference of two running sums over its bytes, so
    the work is a few array operations per byte, whatever the words.
    """
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data.translate(letters), np.uint8)
    inside = raw != 0
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1 if texts else np.zeros(0, np.int64)
    inside[text_ends] = False
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    begin = 0
    while begin < len(starts):
        base = starts[begin]
        stop = max(begin + 1, int(np.searchsorted(ends, base + STRETCH, side="right")))
        size = int(ends[stop - 1] - base)
        up, down = _powers() if size <= STRETCH else (_grow(_BASE, size), _grow(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(raw[base : base + size] * up[:size], out=sums[1:])
        a, b = starts[begin:stop] - base, ends[begin:stop] - base
        hashes[begin:stop] = (sums[b] - sums[a]) * down[a]
        begin = stop
    return Words(data, starts, ends, mixed(hashes), np.searchsorted(starts, np.concatenate([[0], text_ends])))


class Growing:
    """An array that takes more values at its end without being copied each time."""

    def __init__(self, kind):
        self._room, self.size = np.zeros(1024, kind), 0

    def add(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self._room):
            room = np.zeros(2 * size, self._room.dtype)
            room[: self.size] = self._room[: self.size]
            self._room = room
        self._room[self.size : size] = values
        self.size = size

    @property
    def values(self) -> np.ndarray:
        return self._room[: self.size]


class WordCodes:
    """Codes of words, kept by the words' hashes, so that frequent words are encoded once.

    ``encode`` maps a list of words to one list of integers each. A word whose
    place another one has taken is encoded again; past ``1 << bits`` words all
    are forgotten. Neither changes a result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], bits: int = 18):
        self.encode, self.bits = encode, bits
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(1 << self.bits, np.uint64)
        self._numbers = np.zeros(1 << self.bits, np.int32)
        self._lengths, self._starts, self._codes = Growing(np.int32), Growing(np.int64), Growing(np.int32)

    @property
    def lengths(self) -> np.ndarray:
        return self._lengths.values

    @property
    def codes(self) -> np.ndarray:
        return self._codes.values

    def look_up(self, words: Words) -> np.ndarray:
        """A number for each word, equal for equal words; they index ``lengths`` until the next call."""
        if self._lengths.size > 1 << self.bits:
            self._clear()
        place = (words.hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = self._numbers[place].astype(np.int64)
        missing = np.flatnonzero(self._hashes[place] != words.hashes)
        if len(missing):
            fresh, first, which = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            coded = self.encode([words.data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            numbers = self._lengths.size + np.arange(len(fresh))
            self._starts.add(self._codes.size + np.cumsum(lengths) - lengths)
            self._lengths.add(lengths)
            self._codes.add(np.fromiter(chain.from_iterable(coded), np.int32, int(lengths.sum())))
            self._hashes[place[at]], self._numbers[place[at]] = fresh, numbers
            found[missing] = numbers[which]
        return found

    def codes_of(self, found: np.ndarray) -> np.ndarray:
        """Codes of the looked-up words, one word after the other."""
        return self.codes[ragged(self._starts.values[found], self.lengths[found])]

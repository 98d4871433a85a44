"""Helpers for the operators that read whole texts inside tasks: bounded slices and distinct-word lookups."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text that a task holds as separate words at a time; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
# Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Rows that a Python worker receives at a time; Spark's default of 10,000 whole texts can take 100 MB per worker.
ROWS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session hand whole texts to Python workers a thousand at a time, if it doesn't take fewer already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_PER_BATCH:
        spark.conf.set(setting, str(ROWS_PER_BATCH))


def release_memory() -> None:
    """Give freed memory back to the system. Workers outlive their tasks, and later stages need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one slice stay near ``limit`` bytes. No row is left out."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        group = np.cumsum(size) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(size)], strict=True):
            yield batch.slice(start, stop - start)
    release_memory()


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 bytes of a text column; null becomes empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class _Numbers(dict):
    """Number words in order of first sight."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


class Lexicon:
    """Codes of words, computed once per distinct word.

    ``encode`` maps a list of new words to one list of integers each. Texts
    repeat their words, so tokenizers see each word once per worker instead
    of once per occurrence. The memory is bounded: past ``limit`` words the
    lexicon forgets everything and starts again, which changes no result.
    """

    def __init__(self, encode: Callable[[list], list[list[int]]], limit: int = REMEMBERED_WORDS, kind=np.int32):
        self.encode, self.limit, self.kind = encode, limit, kind
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.codes = np.zeros(0, self.kind)

    def look_up(self, words: list) -> np.ndarray:
        """Numbers of the words; they index ``lengths`` and ``starts`` until the next call."""
        if len(self.numbers) > self.limit:
            self._clear()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            fresh = list(self.numbers)[known:]
            coded = self.encode(fresh)
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            codes = np.fromiter((c for word in coded for c in word), self.kind, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.codes) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.codes = np.concatenate([self.codes, codes])
        return found

    def codes_of(self, found: np.ndarray) -> np.ndarray:
        """Codes of the looked-up words, one word after the other."""
        return self.codes[ragged(self.starts[found], self.lengths[found])]

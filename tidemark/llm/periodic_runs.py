"""Stretches of text that repeat the same words over and over, found with suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import slices, texts
from tidemark.llm.suffix_tree import runs
from tidemark.llm.words import WHITE_SPACE, Words, alphabet, find_words, mixed

# A run has at least so many periods and so many words.
LEAST_POWER = 4
LEAST_WORDS = 6
# In a run, every stretch of so many words has an equal one a period further or earlier.
GRAM = LEAST_WORDS - 1

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def stretches(words: Words) -> list[tuple[int, int]]:
    """Where runs can lie, as ranges of words; no run leaves its range.

    All five-word stretches of a run recur within a quarter of its length.
    Words outside such stretches are left out, and so are ranges too short for
    the distance at which their words recur.
    """
    n = len(words.hashes)
    if n < LEAST_WORDS:
        return []
    owner = words.owners()
    gram = words.hashes[: n - GRAM + 1].copy()
    for k in range(1, GRAM):
        gram = mixed(gram) + words.hashes[k : n - GRAM + 1 + k]
    place = np.flatnonzero(owner[: n - GRAM + 1] == owner[GRAM - 1 :])
    key = gram[place] ^ mixed(owner[place].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    place, key = place[order], key[order]
    gap = np.where(key[1:] == key[:-1], np.diff(place), n)
    nearest = np.minimum(np.append(gap, n), np.insert(gap, 0, n))
    recurs = nearest < n
    place, nearest = place[recurs], nearest[recurs]
    order = np.argsort(place)
    place, nearest = place[order], nearest[order]
    while len(place):
        # Ranges end where the next recurring stretch doesn't touch this one, or belongs to another text.
        cut = np.flatnonzero((np.diff(place) > GRAM) | (np.diff(owner[place]) > 0))
        first, last = np.insert(cut + 1, 0, 0), np.append(cut, len(place) - 1)
        length = place[last] + GRAM - place[first]
        keep = nearest * LEAST_POWER <= np.repeat(length, last - first + 1)
        if keep.all():
            return list(zip(place[first].tolist(), (place[last] + GRAM).tolist(), strict=True))
        place, nearest = place[keep], nearest[keep]
    return []


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = alphabet(WHITE_SPACE)
    for batch in slices(batches, "text"):
        raw = texts(batch, "text")
        words = find_words(raw, letters)
        found: dict[int, list[np.ndarray]] = {}
        for a, b in stretches(words):
            rows = runs(words.hashes[a:b], LEAST_POWER)
            rows = rows[rows[:, 1] >= LEAST_WORDS]
            if len(rows):
                text = int(np.searchsorted(words.first, a, side="right")) - 1
                found.setdefault(text, []).append(rows + [a - words.first[text], 0, 0])
        every, sizes, out = [np.zeros((0, 3), np.int64)], [0], []
        for k, text in enumerate(raw):
            parts = text.split()
            if k in found:
                mine = np.concatenate(found[k])
                mine = mine[np.lexsort([mine[:, 2], mine[:, 0]])]
                every.append(mine)
                repeated = np.zeros(len(parts) + 1, np.int64)
                np.add.at(repeated, mine[:, 0] + mine[:, 2], 1)
                np.add.at(repeated, mine[:, 0] + mine[:, 1], -1)
                parts = [parts[i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
                sizes.append(len(mine))
            else:
                sizes.append(0)
            out.append(b" ".join(parts))
        rows = np.concatenate(every)
        flat = pa.StructArray.from_arrays([pa.array(rows[:, c]) for c in range(3)], fields=list(_RUN))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), flat),
             pa.array(out, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "text"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run of repeated words in ``docs`` (doc_id, text), and the text without the repeats.

    Words are what white space separates, numbered from 0. A run is a stretch
    of at least six words in which each word equals the one a period further
    on, at least four periods long, that no neighbouring word extends. ``text``
    keeps each run's first period and all words outside runs, joined by single
    spaces. ``runs`` is sorted by start and period.

    A null, empty or blank text has no words and no runs. Repeated rows are
    judged each, null ids stay null, an empty table gives an empty result, and
    further columns are ignored. A run's trees take about 500 bytes a word.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, SCHEMA)


def describe_runs(found: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most periods, and digests of all runs and of the text."""

    def more_periods(a, b):
        more = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(order).cast("int")

    top = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )

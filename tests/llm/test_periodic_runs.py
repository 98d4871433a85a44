"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import periodic_runs, suffix_tree


def plain(symbols, power, least=1):
    """All maximal runs, by comparing the sequence with itself at every distance."""
    s = np.unique(np.array(symbols, dtype=object).astype(str), return_inverse=True)[1] if len(symbols) else np.zeros(0)
    found = []
    for q in range(1, len(s) // power + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], s[:-q] == s[q:], [0]]).astype(int)))
        found += [(int(a), int(b - a) + q, q) for a, b in zip(edges[::2], edges[1::2]) if b - a + q >= max(least, power * q)]
    return sorted(r for r in found if not any(o[2] < r[2] and o[0] <= r[0] and o[0] + o[1] >= r[0] + r[1] for o in found))


def test_random_sequences():
    rng = random.Random(1)
    for _ in range(1500):
        n, letters, period = rng.randint(1, 40), rng.randint(1, 4), rng.randint(1, 7)
        s = [rng.randrange(letters) for _ in range(n)]
        if rng.random() < 0.5:
            s = [s[i % period] if 3 < i < n - 2 and period < n else s[i] for i in range(n)]
        for power in (2, 4):
            assert sorted(map(tuple, suffix_tree.runs(np.array(s), power).tolist())) == plain(s, power), s


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark, odd_documents, odd_texts):
    rng = random.Random(2)
    # Made-up texts with repeats: stuck phrases inside prose, a period in the hundreds, two runs side by side.
    made = [t for t in odd_texts if t is None or len(t) < 50_000]
    for _ in range(60):
        phrase = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 30))]
        parts = [[rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))], phrase * rng.randint(1, 9),
                 [rng.choice("ab")] * rng.randint(0, 9), phrase[: len(phrase) // 2]]
        made.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").withColumn("runs", F.lit("x"))
    for r in periodic_runs.collapse_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", made[r.doc_id] or "")
        want = plain(words, 4, 6)
        assert [tuple(x) for x in r.runs] == want
        assert r.text == collapsed(words, want)


def test_run_with_most_periods_comes_first(spark):
    text = "a b a b a b a b x " + "c " * 7 + "y " + "d " * 7 + "z " + "e f " * 10
    docs = spark.createDataFrame([(1, text), (2, "no run here"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.describe_runs(periodic_runs.collapse_runs(docs)).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (4, 25, 20, 2, 10000)
    assert rows[2].n_runs == rows[3].n_runs == 0 and rows[2].start is None and rows[3].exponent_milli is None


def test_empty_table(odd_documents):
    assert periodic_runs.collapse_runs(odd_documents.limit(0)).count() == 0

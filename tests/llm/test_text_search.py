"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tidemark.llm import text_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain(docs, items, best):
    held = [(i, terms(t)) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    holding = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scored = []
        for (i, c), length in zip(held, lengths, strict=True):
            score = 0
            for w, k in terms(text).items():
                if w in c:
                    m = 100 - 25 + 25 * length * n // total
                    score += k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:best], 1)]
    return out


def test_equals_scoring_everything(spark, odd_documents, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(text_search, "BLOCK_BYTES", 400)
    # Made-up queries: repeats, unusual characters, no known term, no term, null.
    items = [(k, prose(rng, rng.randint(1, 30))) for k in range(20)]
    items += [(20, "river river river"), (21, "zzz"), (22, "... !"), (23, None), (24, "日本語のテキスト É İSTANBUL"), (None, "boats")]
    frame = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("x"))
    docs = odd_documents.withColumn("n_terms", F.lit("x"))
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = text_search.search(docs, frame, best=7)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain(rows, items, 7), key=repr)


def test_thousands_of_copies_tie_by_id(spark):
    text = F.when(F.col("id") < 5000, "the quiet river").otherwise("the mills")
    docs = spark.range(9000).select(F.abs(5000 - F.col("id")).alias("doc_id"), text.alias("text")).repartition(4)
    found = text_search.search(docs, spark.createDataFrame([(1, "quiet")], "item_id long, text string"))
    assert [(r["rank"], r.doc_id) for r in found.orderBy("rank").collect()] == [(k, k) for k in range(1, 21)]


def test_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert text_search.search(odd_documents.limit(0), items).count() == 0
    assert text_search.search(odd_documents, items.limit(0)).count() == 0

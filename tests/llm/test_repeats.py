"""Removal of repeated strings against looking at every string."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from tests.llm.conftest import prose
from tidemark.llm import repeats


def plain(texts: list[str | None]) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    times = Counter(d[p : p + 200] for d in data for p in range(len(d) - 199))
    out = []
    for d in data:
        removed = bytearray(len(d))
        for p in range(len(d) - 199):
            if times[d[p : p + 200]] > 1:
                removed[p : p + 200] = b"\1" * 200
        kept = bytes(c for c, gone in zip(d, removed, strict=True) if not gone)
        spans = bytes(removed).split(b"\0")
        out.append((len(d), sum(removed), sum(map(bool, spans)), sha256(kept).hexdigest()))
    return out


def test_spans_match_every_string(spark, odd_texts):
    rng = random.Random(10)
    passage, base = prose(rng, 80), prose(rng, 200)
    texts = [*odd_texts, "ab" * 150, "abc" * 70, "z" * 200, "z" * 201, "é" * 99, "é" * 100]
    for k in range(60):
        a = rng.randrange(0, 200)
        texts.append(f"{prose(rng, rng.randint(0, 40))} {passage[a : a + rng.choice([198, 199, 200, 201, 250, 400])]} {prose(rng, 9)}")
        at = rng.randrange(len(base))
        texts.append(base[:at] + rng.choice(["X", "Q!", ""]) + base[at + k % 3 :])
    rng.shuffle(texts)
    frame = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, text_key int, start int").repartition(5)
    rows = sorted(repeats.repeat_digests(frame).collect())
    assert [tuple(r)[1:] for r in rows] == plain(texts)


def test_odd_tables(odd_documents):
    assert repeats.repeat_digests(odd_documents).count() == odd_documents.count()
    assert repeats.repeat_digests(odd_documents.limit(0)).count() == 0
    assert set(repeats.with_repeats(odd_documents).columns) == {*odd_documents.columns, "repeats"}


def test_clashing_columns_stay(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, "a", 1), (2, text + " end", "b", 2)], "doc_id long, text string, text_key string, repeats int")
    rows = repeats.cut_repeats(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text.strip(), r.text_key, r.repeats) for r in rows] == [(1, "", "a", 1), (2, "end", "b", 2)]


def test_looking_keys_up_takes_no_second_python_worker(odd_documents, capsys):
    repeats.with_repeats(odd_documents).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "EvalPython" not in plan

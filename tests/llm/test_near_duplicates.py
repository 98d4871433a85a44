"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.conftest import prose
from tidemark.llm import near_duplicates


def plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and group[a] > group[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited(rng: random.Random, text: str, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice(["changed", "Edited", "new"])
    return " ".join(words)


def test_groups_match_all_pairs(spark, odd_texts):
    rng = random.Random(8)
    shared = prose(rng, 60)
    texts = [*odd_texts]
    for length in (3, 6, 20, 90, 400):
        base = prose(rng, length)
        texts += [edited(rng, base, rng.randint(0, 1 + length // 25)) for _ in range(25)]
    texts += [f"{shared} {prose(rng, 100)}" for _ in range(40)]
    texts += [edited(rng, shared, 2) for _ in range(60)]
    rows = [(k, text) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == plain_groups(rows)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(9)
    sketch = np.zeros(near_duplicates.COUNTERS, np.uint32)
    for _ in range(3000):
        size = int(rng.integers(1, 300))
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        frequent = common[: int(size * rng.random() * 1.3)]
        sketch[frequent >> np.uint64(44)] = rng.integers(1, 200, len(frequent))
        lacking = int(rng.integers(0, size // 4 + 1))
        one = np.unique(common)
        two = np.unique(np.concatenate([common[lacking:], rng.integers(0, 2**63, size // 8, dtype=np.uint64)]))
        both = len(np.intersect1d(one, two))
        if 4 * both >= 3 * (len(one) + len(two) - both):
            keys = [set(near_duplicates.signatures(s, sketch, 50).tolist()) for s in (one, two)]
            fewest = min(len(one), len(two)) // near_duplicates.PER_KEY + 1
            assert len(keys[0] & keys[1]) >= fewest


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(10)
    for _ in range(500):
        one = np.unique(rng.integers(0, 2**63, int(rng.integers(1, 900)), dtype=np.uint64))
        kept = one[: int(len(one) * rng.random())]
        two = np.unique(np.concatenate([kept, rng.integers(0, 2**63, int(rng.integers(1, 300)), dtype=np.uint64)]))
        bound = near_duplicates.least_difference(*map(near_duplicates.parity_sketch, (one, two)))
        assert bound <= len(np.setxor1d(one, two))
    assert near_duplicates.least_difference(*[near_duplicates.parity_sketch(one)] * 2) == 0


def test_copies_send_each_key_once(spark):
    def keys(batches):
        for batch in batches:
            size = [len(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([1] * len(size), pa.int64()), pa.array(size, pa.int64()), pa.array(size, pa.int32())],
                                             ["key", "set_id", "n_shingles"])

    texts = ["same"] * 50 + ["SAME", "other", "a third"]
    frame = spark.createDataFrame([(text, hash(text) % 10**9, len(text)) for text in texts], "text string, text_key long, set_id long")
    index = near_duplicates._index(frame.repartition(4), near_duplicates._copied(frame), keys)
    assert sorted(r.set_id for r in index.collect()) == [4, 5, 7]


def test_whole_sets_stay_where_they_are_read(spark, monkeypatch):
    plans, materialize = [], near_duplicates.materialize

    def recorded(frame):
        if "shingles" in frame.columns:
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return materialize(frame)

    monkeypatch.setattr(near_duplicates, "materialize", recorded)
    rows = [(k, f"one text of {k // 2} that two documents have in common") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).where("component_id <> doc_id").count() == 20
    assert "MapInArrow" in plans[0] and "hashpartitioning" not in plans[0]


def test_counts_take_few_bytes():
    parts = near_duplicates.COUNTERS // near_duplicates.PARTS
    for most, size in ((0, 1), (255, 1), (256, 2), (70_000, 4)):
        counts = np.full(parts, most, np.uint32)
        packed = near_duplicates.pack_counts(counts)
        assert len(packed) == size * parts and (near_duplicates.unpack_counts(packed) == counts).all()


def test_odd_rows(odd_documents):
    assert near_duplicates.near_duplicates(odd_documents).count() == odd_documents.count()
    assert near_duplicates.near_duplicates(odd_documents.limit(0)).count() == 0


def test_large_family_of_loose_copies(spark, monkeypatch):
    """Many copies of one text, some too different from all others: links stay whole, and no pair is made for the rest."""
    rng = random.Random(14)
    words = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = []
    for _ in range(150):
        copy = list(words)
        for _ in range(rng.choice([1, 2, 3, 5, 6, 7])):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
        texts += [" ".join(copy)] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.2:
            texts.append(" ".join([*copy, "and", "more"]))
    rows = list(enumerate(texts))
    compared, all_pairs = [], near_duplicates._all_pairs

    def counted(*given):
        pairs = all_pairs(*given)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_all_pairs", counted)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame).collect()}
    assert found == plain_groups(rows)
    assert 10 < len({component for _, component in found.values()}) and sum(compared) < 2 * len(rows)

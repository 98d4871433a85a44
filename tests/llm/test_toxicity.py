"""The classifier on insults and prose made up for the tests, and rows it must not fail on."""

from __future__ import annotations

import random

import pytest

from tests.llm.conftest import prose
from tidemark.llm import toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = []
    for k in range(900):
        words = prose(rng, rng.randint(5, 120)).split()
        toxic = k % 3 == 0
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), "dunder" + rng.choice(["head", "heads", "ling", "pate."]))
        rows.append((k, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_held_out_accuracy(labelled):
    classifier = toxicity.classifier_for(labelled.drop("toxic"), labelled.drop("text"))
    rows = toxicity.score_toxicity(labelled, classifier).where("held_out").join(labelled, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.predicted == r.toxic for r in rows) > 0.97 * len(rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)


def test_odd_rows(labelled, odd_documents):
    classifier = toxicity.classifier_for(labelled.drop("toxic"), labelled.drop("text"))
    rows = toxicity.score_toxicity(odd_documents, classifier).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(odd_documents.limit(0), classifier).count() == 0


def test_without_labels_nothing_is_toxic(labelled, odd_documents):
    classifier = toxicity.classifier_for(labelled.drop("toxic"), labelled.drop("text").limit(0))
    assert not any(r.predicted for r in toxicity.score_toxicity(odd_documents, classifier).collect())

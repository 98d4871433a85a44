"""Rows for the tests of the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the river bends near old mills while quiet boats drift past été über niño 42 don't END".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long and repeated texts, and texts with unusual characters."""
    rng = random.Random(7)
    base = [prose(rng, rng.randint(1, 300)) for _ in range(40)]
    return [
        None, "", " \n\t ", "x", "x", "a" * 5000, "word " * 3000, prose(rng, 20000),
        "tabs\tand\x0bfeeds\x0c and hard spaces\x1c\x1d \u0085 end", "  two  spaces \n\n here \r\n ",
        "<|endoftext|> inside<|endoftext|>text <|startoftext|>", "日本語のテキスト 한국어 🎉🎉 é İSTANBUL ΣΑΣ Σ",
        "### $$$ %%% | | <b> && **", "Same words again and again here now. " * 30, *base, *base[:5],
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as documents, with null and repeated ids and a column that operators make themselves."""
    ids = [None, 0, 0, *range(1, len(odd_texts) - 2)]
    rows = [(i, t, [None, "en", "de", "xx"][k % 4], 9) for k, (i, t) in enumerate(zip(ids, odd_texts, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard int").repartition(3).cache()

"""Packed pieces against the tokenizer's own ids, and window cuts against exhaustive search."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing
from tidemark.llm.batches import tokenizer_file


def test_pieces_hold_each_id_once(odd_documents):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = packing.pack_documents(odd_documents).collect()
    expected = sorted(
        zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
        for r in odd_documents.collect()
    )
    ids = {}
    for r in odd_documents.collect():
        ids.setdefault(r.doc_id, []).append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    total = 0
    for r in rows:
        assert any(
            len(x) == r.doc_tokens
            and zlib.crc32(np.array(x[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
            for x in ids[r.doc_id]
        )
        total += r.length
    assert total == sum(len(x) for group in ids.values() for x in group)
    assert len(expected) == sum(r.start == 0 for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.WINDOW


def test_cuts_have_the_least_cost():
    rng = random.Random(3)

    def cost(length, penalty):
        return penalty + (0 if length & (length - 1) == 0 else 16 - length)

    for _ in range(60):
        gaps = [rng.randint(1, 9) for _ in range(rng.randint(1, 9))]
        position = np.cumsum([0, *gaps])
        penalty = np.array([rng.choice([0, 1, 4]) for _ in position])
        cuts = packing.choose_cuts(position, penalty, 16)
        inner = range(1, len(position) - 1)
        every = (
            sum(cost(position[b] - position[a], penalty[b]) for a, b in itertools.pairwise(path))
            for n in range(len(inner) + 1)
            for middle in itertools.combinations(inner, n)
            for path in [[0, *middle, len(position) - 1]]
            if all(position[b] - position[a] <= 16 for a, b in itertools.pairwise(path))
        )
        assert sum(cost(position[b] - position[a], penalty[b]) for a, b in itertools.pairwise(cuts)) == min(every)


def test_sequences_fill_up(spark):
    text = "A few plain words make a sentence. " * 40
    frame = spark.createDataFrame([(k, text[k:]) for k in range(100)], "doc_id long, text string").coalesce(1)
    length = defaultdict(int)
    for r in packing.pack_documents(frame).collect():
        length[r.sequence_id] += r.length
    *others, _ = (length[k] for k in sorted(length))
    assert min(others) > 0.8 * packing.WINDOW


def test_empty_table(odd_documents):
    assert packing.pack_documents(odd_documents.limit(0)).count() == 0

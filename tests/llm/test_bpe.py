"""Encoding and decoding against the tokenizer library, and the stream against whole pieces."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe
from tidemark.llm.batches import tokenizer_file


@pytest.fixture(scope="module")
def coder():
    return bpe.Transducer(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_random_strings(coder, library):
    rng = random.Random(1)
    letters = " \n\t\x0b\x1c\x85\xa0  ab'sdtllé日́🎉09.,!<>_ 　ΣE\0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    texts += ["<|endoftext|>".join(texts[i : i + 3]) for i in range(50)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_pieces_leave_in_steps(coder, library):
    rng = random.Random(2)
    for text in ["a" * 9000, "".join(rng.choices("theinorat", k=9000)), "".join(rng.choices("日本語漢字", k=5000))]:
        expected = library.encode(text, add_special_tokens=False).ids
        data = text.encode()
        assert list(coder.stream(data[k : k + 700] for k in range(0, len(data), 700))) == expected


def test_broken_characters_decode_as_in_the_library(coder, library):
    rng = random.Random(3)
    for _ in range(300):
        ids = [rng.randrange(50257) for _ in range(6)]
        assert "".join(coder.decode(ids, step=1)) == library.decode(ids, skip_special_tokens=False)


def test_documents(odd_documents, library):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id or -1, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    rows = bpe.round_trips(odd_documents).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows) == sorted(expected)
    assert sorted(len(r.ids) for r in bpe.encode_documents(odd_documents).collect()) == sorted(x[1] for x in expected)
    assert bpe.round_trips(odd_documents.limit(0)).count() == 0

"""Packing token sequences: window cuts at document or sentence ends, chosen by dynamic programming."""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import slices, small_batches, texts, tokenizer_file
from tidemark.llm.words import WHITE_SPACE, WordCodes, alphabet, find_words

WINDOW = 2048
# A worker remembers the ids of about 1 << REMEMBERED_BITS words, and of so many parts of words.
REMEMBERED_BITS = 20
REMEMBERED = 50_000
END_OF_DOCUMENT = 1
# What a cut costs, in padding tokens: none at a document's end, little at a sentence's, most inside a sentence.
SENTENCE_PENALTY = 1
INNER_PENALTY = 4
# A sentence longer than this many tokens may also be cut inside, every so many tokens.
INNER_STEP = 64

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@cache
def word_encoder(path: str):
    """A function from UTF-8 words without ASCII white space to their ids in a word-end BPE vocabulary.

    The vocabulary drops white space and never joins tokens across it, so a
    text's ids are those of its words, one after the other. Most words skip the
    tokenizer's own normalizing and splitting, which take most of its time, and
    go to its merging step at once. Words with a special token or unusual white
    space go through all of it.
    """
    import regex
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    special = "|".join(regex.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    # How the vocabulary file splits normalized text.
    parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    model = tokenizer.model
    # Special tokens, white space beyond ASCII, and control characters on which libraries disagree.
    unusual = regex.compile(rf"[\s\x1c-\x1f]|{special}" if special else r"[\s\x1c-\x1f]")
    letters = byte_letters()
    known: dict[str, list[int]] = {}

    def encode(words: list[bytes]) -> list[list[int]]:
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for raw in words:
            word = raw.decode()
            if unusual.search(word):
                out.append(tokenizer.encode(word, add_special_tokens=False).ids)
                continue
            ids: list[int] = []
            plain = word if word.isascii() else unicodedata.normalize("NFC", word)
            # The vocabulary lowers each letter by itself; only sigma depends on its neighbours otherwise.
            plain = "".join(map(str.lower, plain)) if "Σ" in plain else plain.lower()
            for part in parts.findall(plain):
                if part not in known:
                    spelled = part if part.isascii() and part.isprintable() else "".join(letters[b] for b in part.encode())
                    known[part] = [token.id for token in model.tokenize(spelled)]
                ids += known[part]
            out.append(ids)
        return out

    return encode


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes get
    the characters from code point 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def choose_cuts(position: np.ndarray, penalty: np.ndarray, window: int = WINDOW, last_only: bool = False) -> np.ndarray:
    """Indexes of the chosen cuts, the first and last candidate included.

    ``position`` ascends from 0 and has no gap over ``window``. A window from i
    to j costs ``window - length`` of padding, none if its length is a power of
    two, plus j's penalty. With ``last_only`` no window but the last gets short
    for free, so that the others fill up. Without the powers the best i is the one with the
    least cost(i) + position(i) within reach, which a monotone queue keeps in
    front, so each candidate is handled once.
    """
    exact: dict[int, list[int]] = {}
    size, first = 1, len(position) - 1 if last_only else 0
    while size < window:
        begins = position[first:] - size
        at = np.searchsorted(position, begins)
        for j in np.flatnonzero(position[at] == begins).tolist():
            exact.setdefault(first + j, []).append(int(at[j]))
        size *= 2
    places, penalties = position.tolist(), penalty.tolist()
    cost, before = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - window:
            queue.popleft()
        least, _, i = queue[0]
        best = least + window - here
        for k in exact.get(j, ()):
            if cost[k] < best:
                best, i = cost[k], k
        cost[j], before[j] = best + penalties[j], i
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return np.array(cuts[::-1])


def candidates(ends: np.ndarray, document_ends: np.ndarray, step: int = INNER_STEP) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, with their penalties, from the ends of sentences and documents."""
    known = np.unique(np.concatenate([[0], ends, document_ends]))
    extra = (np.diff(known) - 1) // step
    inner = np.repeat(known[:-1], extra) + step * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    position = np.concatenate([known, inner])
    penalty = np.concatenate([np.full(len(known), SENTENCE_PENALTY), np.full(len(inner), INNER_PENALTY)])
    penalty[: len(known)][np.isin(known, document_ends)] = 0
    order = np.argsort(position)
    return position[order], penalty[order]


def _pack(batches: Iterator[pa.RecordBatch], path: str, window: int) -> Iterator[pa.RecordBatch]:
    encode = word_encoder(path)
    letters, lexicon = alphabet(WHITE_SPACE), WordCodes(encode, REMEMBERED_BITS)
    closing = np.array([ids[-1] for ids in encode([b".", b"!", b"?"])])
    sequence = TaskContext.get().partitionId() << 33
    # Tokens that lie in no finished window yet, and for each document with such tokens: id, tokens, those before.
    ids, ends = np.zeros(0, "<u4"), np.zeros(0, np.int64)
    open_docs: list[tuple[int | None, int, int]] = []

    def finish(last: bool) -> pa.RecordBatch:
        nonlocal ids, ends, open_docs, sequence
        length = np.array([total - start for _, total, start in open_docs], np.int64)
        stops = np.cumsum(length)
        position, penalty = candidates(ends, stops)
        cuts = position[choose_cuts(position, penalty, window, last_only=True)]
        if not last:
            cuts = cuts[: max(1, len(cuts) - 2)]  # the last windows wait for the documents that follow
        done = cuts[-1]
        edges = np.unique(np.concatenate([cuts, stops[stops < done]]))
        begins, lengths = edges[:-1], np.diff(edges)
        owner = np.searchsorted(stops, begins, side="right")
        at = np.searchsorted(cuts, begins, side="right") - 1
        begun = stops - length
        docs = [open_docs[k] for k in owner]
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([doc[0] for doc in docs], pa.int64()),
                pa.array([doc[2] + int(b - begun[k]) for doc, b, k in zip(docs, begins, owner, strict=True)], pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array([zlib.crc32(ids[b : b + n]) for b, n in zip(begins, lengths, strict=True)], pa.int64()),
                pa.array([doc[1] for doc in docs], pa.int64()),
                pa.array(sequence + at, pa.int64()),
                pa.array(begins - cuts[at], pa.int64()),
            ],
            names=[field.split()[0] for field in SCHEMA.split(", ")],
        )
        sequence += len(cuts) - 1
        keep = int(np.searchsorted(stops, done, side="right"))
        open_docs = [
            (doc, total, start + max(0, int(done - b)))
            for (doc, total, start), b in zip(open_docs[keep:], begun[keep:], strict=True)
        ]
        ids, ends = ids[done:].copy(), ends[ends > done] - done
        return batch

    for batch in slices(batches, "text"):
        words = find_words(texts(batch, "text"), letters)
        found = lexicon.look_up(words)
        before_word = np.concatenate([[0], np.cumsum(lexicon.lengths[found])])
        closes = before_word[words.first[1:]]
        fresh = np.insert(lexicon.codes_of(found), closes, END_OF_DOCUMENT).astype("<u4")
        ends = np.concatenate([ends, len(ids) + 1 + np.flatnonzero(np.isin(fresh, closing))])
        stops = len(ids) + closes + np.arange(1, len(closes) + 1)
        totals = np.diff(stops, prepend=len(ids))
        open_docs += [(doc, int(n), 0) for doc, n in zip(batch.column("doc_id").to_pylist(), totals, strict=True)]
        ids = np.concatenate([ids, fresh])
        yield finish(last=False)
    if open_docs:
        yield finish(last=True)


def pack_documents(docs: DataFrame, path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens, in row order.

    Each document is its ids and one closing id. A task packs the rows that it
    reads in their order, so nothing is shuffled and only the last sequence of
    a task can stay short. One row comes back per piece of a document in a
    sequence: ``start`` counts the document's ids before the piece, and
    ``offset`` the sequence's ids before it.

    A null or empty text is the closing id alone. A long text spans as many
    sequences as it needs. Repeated rows are packed each, null ids stay null,
    an empty table gives an empty result, and further columns are ignored.
    """
    path = path or tokenizer_file("word_bpe_49k.json")
    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack(batches, path, window), SCHEMA
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

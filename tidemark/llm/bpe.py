"""Byte-pair encoding and decoding as streams with a bounded lookahead."""

from __future__ import annotations

import codecs
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Lexicon, slices, tokenizer_file
from tidemark.llm.packing import byte_letters

# White space as the vocabulary's split pattern understands it.
SPACE = "\t-\r \x85\xa0  -     　"
# The split pattern of the vocabulary: contractions, words, numbers, other characters, white space.
PIECES = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Pieces up to this many bytes are merged together, longer ones one by one.
SHORT = 48
# Bytes that a long piece advances at a time, besides the lookahead.
STEP = 4096
NEVER = 1 << 30


def sufficient_lookahead(merges: list[tuple[int, int, int]], size: dict[int, int]) -> int:
    """Bytes after a token that decide whether it is final, for merges (left, right, merged) in order of rank.

    Whether a token arises is decided ``known`` bytes after its end: its right
    half must arise, and must not have gone into an earlier merge with what
    follows. Whether a token stays is decided by the longest partner with
    which it could merge, and by what decides that partner.
    """
    known = dict.fromkeys(size, 0)
    partner = dict.fromkeys(size, 0)
    for left, right, merged in merges:
        known[merged] = max(known[left] - size[right], known[right], partner[right])
        partner[left] = max(partner[left], size[right] + known[right])
    return max(max(known.values()), max(partner.values()))


class Transducer:
    """Encode text to ids and back with the vocabulary and merge list of a byte-level BPE file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        letters = byte_letters()
        byte = {letter: bytes([b]) for b, letter in enumerate(letters)}
        self.spelled = {i: b"".join(byte[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.spelled |= {i: token.encode() for token, i in self.special.items()}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in stored["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.lookahead = sufficient_lookahead(merges, {i: len(x) for i, x in self.spelled.items()})
        self.of_byte = np.array([vocabulary[letter] for letter in letters], np.int64)
        self.merge_of = {(a << 32) + b: (rank, merged) for rank, (a, b, merged) in enumerate(merges)}
        keys = np.fromiter(self.merge_of, np.int64, len(self.merge_of))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NEVER)
        self.merged = np.append(np.array([m for _, _, m in merges])[order], 0)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.runs = re.compile(f"[{SPACE}]{{2,}}")
        self.lexicon = Lexicon(self._encode_units)

    def units(self, text: str) -> list[str]:
        """Cut a text where the split pattern always cuts: before single spaces and around longer white space."""
        out: list[str] = []
        start, lead = 0, ""
        for run in self.runs.finditer(text):
            out += _before_spaces(lead + text[start : run.start()])
            gap = run.group()
            if run.end() == len(text):
                return [*out, gap]
            out.append(gap[:-1])
            start, lead = run.end(), gap[-1]
        return out + _before_spaces(lead + text[start:])

    def _encode_units(self, units: list[str]) -> list[list[int]]:
        split = [[] if unit in self.special else [p.encode() for p in self.pieces.findall(unit)] for unit in units]
        fresh = list({piece for pieces in split for piece in pieces})
        short = [piece for piece in fresh if len(piece) <= SHORT]
        ids = dict(zip(short, self._merge_together(short), strict=True))
        ids |= {piece: list(self.stream([piece])) for piece in fresh if len(piece) > SHORT}
        return [
            [self.special[unit]] if unit in self.special else [i for piece in pieces for i in ids[piece]]
            for unit, pieces in zip(units, split, strict=True)
        ]

    def _merge_together(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of many short pieces: each round applies every piece's merge of least rank."""
        done: list[list[int]] = [[] for _ in pieces]
        tokens = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        while len(tokens):
            pair = (tokens[:-1] << 32) + tokens[1:]
            at = np.searchsorted(self.keys, pair)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], NEVER)
            rank = np.append(rank, NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            final = least == NEVER
            if final.any():
                of, ids = owner[final], tokens[final].tolist()
                edges = [*np.flatnonzero(np.diff(of, prepend=-1)).tolist(), len(of)]
                for a, b in zip(edges, edges[1:], strict=False):
                    done[of[a]] = ids[a:b]
            hit = (rank == least) & ~final
            # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
            places = np.flatnonzero(hit)
            first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            in_run = np.arange(len(places)) - np.repeat(first, np.diff(first, append=len(places)))
            places = places[in_run % 2 == 0]
            tokens[places] = self.merged[at[places]]
            stay = ~final
            stay[places + 1] = False
            tokens, owner = tokens[stay], owner[stay]
        return done

    def _merge_one(self, piece: bytes) -> list[int]:
        """Ids of one piece, merging by rank from a heap over a linked list."""
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], i, pair) for i in range(n - 1)
                if (found := self.merge_of.get(pair := (tokens[i] << 32) + tokens[i + 1]))]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if tokens[i] is None or j == n or (tokens[i] << 32) + tokens[j] != pair:
                continue  # one of the two has merged with another token since
            tokens[i], tokens[j] = self.merge_of[pair][1], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := self.merge_of.get(pair := (tokens[a] << 32) + tokens[b])):
                    heapq.heappush(heap, (found[0], a, pair))
        return [token for token in tokens if token is not None]

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one piece that arrives in chunks. A token leaves once the lookahead behind it is read.

        The memory is that of the lookahead, one step and one chunk, however long the piece is.
        """
        waiting = b""
        for chunk in chunks:
            for k in range(0, len(chunk), STEP):
                waiting += chunk[k : k + STEP]
                if len(waiting) < self.lookahead + STEP:
                    continue
                left = len(waiting)
                for token in self._merge_one(waiting):
                    left -= len(self.spelled[token])
                    if left < self.lookahead:
                        left += len(self.spelled[token])
                        break
                    yield token
                waiting = waiting[len(waiting) - left :]
        yield from self._merge_one(waiting)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts. A special token's text becomes its id."""
        split = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special and "<" in text else [text]
            split.append([unit for part in parts for unit in ([part] if part in self.special else self.units(part))])
        found = self.lexicon.look_up([unit for units in split for unit in units])
        ids = self.lexicon.codes_of(found).tolist()
        ends = np.concatenate([[0], np.cumsum(self.lexicon.lengths[found])])
        edges = ends[np.cumsum([0, *map(len, split)])].tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    def decode(self, ids: Iterable[int], step: int = 65536) -> Iterator[str]:
        """Text of ids, piece by piece. Bytes of an unfinished character wait; invalid ones become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for k in range(0, len(ids), step):
            yield state.decode(b"".join(map(self.spelled.__getitem__, ids[k : k + step])))
        yield state.decode(b"", final=True)


def _before_spaces(text: str) -> list[str]:
    mark = "\0" if "\0" not in text else "\U0010ffff"
    if mark in text:
        return re.split("(?= )", text)
    return text.replace(" ", f"{mark} ").split(mark)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text), as an array column ``ids``.

    A null or empty text has no ids. Repeated rows are encoded each, null ids
    stay null, an empty table gives an empty result, and further columns are
    ignored.
    """
    path = path or tokenizer_file("byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Transducer(path)
        for batch in slices(batches, "text"):
            ids = coder.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trips(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Count and checksum the ids of every text, and checksum the text decoded from them.

    Checksums are made where the ids are, so that neither ids nor texts travel.
    Rows are treated as in ``encode_documents``.
    """
    path = path or tokenizer_file("byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Transducer(path)
        written = {i: str(i) for i in coder.spelled}
        for batch in slices(batches, "text"):
            counts, of_ids, of_texts = [], [], []
            for ids in coder.encode([text or "" for text in batch.column("text").to_pylist()]):
                decoded = sha256()
                for piece in coder.decode(ids):
                    decoded.update(piece.encode())
                counts.append(len(ids))
                of_ids.append(sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest())
                of_texts.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again."""
    return round_trips(spark.read.parquet(f"{sf_dir}/documents.parquet"))

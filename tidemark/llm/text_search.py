"""Exact ranked search for many queries, with max-sketches that bound every document's score.

A document's term impacts are folded into a short vector by a hash of the term,
keeping the greatest impact per coordinate. One product of these sketches with
the queries' weights gives an upper bound for every document and query. Documents
are then scored exactly in descending order of their bounds, until no bound
reaches the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import slices, texts
from tidemark.llm.words import alphabet, find_words
from tidemark.session import materialize

BEST = 20
# Coordinates of a sketch, and documents whose sketches are held at a time.
WIDTH = 1024
HELD = 2048
# Documents scored exactly in a first step; each further step takes twice as many.
FIRST_STEP = 32
# Queries are answered in blocks of about so many bytes of text.
BLOCK_BYTES = 4 << 20

# ASCII letters and digits and everything beyond ASCII make terms.
TERM_LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
INDEX_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
HIT_SCHEMA = "query int, item_id long, doc_id long, score long"
NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A block of queries: their ids, the distinct terms of all, and each query's terms with repeats counted."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_queries(rows: list[tuple[int | None, str | None]]) -> Queries:
    words = find_words([(text or "").encode() for _, text in rows], TERM_LETTERS)
    vocabulary = np.unique(words.hashes)
    found = [
        np.unique(np.searchsorted(vocabulary, words.hashes[a:b]), return_counts=True)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True)
    ]
    return Queries([i for i, _ in rows], vocabulary, [t for t, _ in found], [n for _, n in found])


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and how often it holds each term of the vocabulary."""
    # Most terms of a text are in no query; the top bits of their hashes tell without a search.
    likely = np.zeros(1 << 18, bool)
    likely[vocabulary >> np.uint64(46)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(texts(batch, "text"), TERM_LETTERS)
            maybe = np.flatnonzero(likely[words.hashes >> np.uint64(46)])
            term = np.searchsorted(vocabulary, words.hashes[maybe])
            known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == words.hashes[maybe]
            owner = np.searchsorted(words.first, maybe[known], side="right") - 1
            held, counts = np.unique(owner * len(vocabulary) + term[known], return_counts=True)
            borders = np.searchsorted(held, np.arange(len(batch) + 1) * len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(borders, (held % len(vocabulary)).astype(np.int32)),
                    pa.ListArray.from_arrays(borders, counts.astype(np.int32)),
                ],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_SCHEMA)


class Best:
    """The best documents found so far for one query; equal scores go by ascending id."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def open_to(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which documents with these upper bounds could still get in."""
        if len(self.scores) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate([self.ids, ids[scores > 0]])
        order = np.lexsort([ids, -scores])[: self.size]
        self.scores, self.ids = scores[order], ids[order]


class Block(NamedTuple):
    """Some documents' impacts, sorted by document and term."""

    ids: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray

    def exact(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        wanted = rows[:, None] * size + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.impacts[at], 0) @ weights


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Rare terms weigh more: a thousand times the logarithm of the inverse share of documents, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term's occurrences in a document count, less in documents longer than the average."""
    damping = 75 + 25 * lengths * documents // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * damping)


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, all_terms: int,
            best: int) -> Iterator[pa.RecordBatch]:
    size = len(weights)
    weighed = [weights[t] * n for t, n in zip(queries.terms, queries.repeats, strict=True)]
    folded = np.zeros((WIDTH, len(weighed)))
    for q, (terms, weight) in enumerate(zip(queries.terms, weighed, strict=True)):
        np.add.at(folded, (terms % WIDTH, q), weight)
    found = [Best(best) for _ in weighed]
    for batch in (b.slice(k, HELD) for b in batches for k in range(0, len(b), HELD)):
        lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        held = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(batch)), held)
        term = lists.flatten().to_numpy().astype(np.int64)
        if not len(term):
            continue
        impact = impacts(counts, batch.column("n_terms").to_numpy()[row], documents, all_terms)
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        block = Block(ids, row * size + term, impact)
        sketches = np.zeros((len(batch), WIDTH))
        np.maximum.at(sketches, (row, term % WIDTH), impact)
        bounds = (sketches @ folded).T
        for q, top in enumerate(found):
            rows = np.flatnonzero(top.open_to(bounds[q], ids))
            rows = rows[np.lexsort([ids[rows], -bounds[q][rows]])]
            step = FIRST_STEP
            while len(rows):
                top.add(block.exact(rows[:step], queries.terms[q], weighed[q], size), ids[rows[:step]])
                rows = rows[step:]
                rows = rows[top.open_to(bounds[q][rows], ids[rows])]
                step *= 2
    for q, top in enumerate(found):
        ids = pa.array(top.ids, mask=top.ids == NO_ID)
        n = len(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array([q] * n, pa.int32()), pa.array([queries.ids[q]] * n, pa.int64()), ids, pa.array(top.scores)],
            ["query", "item_id", "doc_id", "score"],
        )


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Document counts and lengths come from all documents. Equal scores rank by
    ascending doc_id, null ids last. Repeated rows rank each, documents without
    a shared term never do, and an item without terms, or an empty table, gives
    no rows. Further columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = None
    for k in range(blocks):
        queries = read_queries(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect())
        if not len(queries.vocabulary):
            continue
        answers = _answer(docs, queries, best)
        out = answers if out is None else out.unionByName(answers)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if out is None else out


def _answer(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    index = materialize(index_documents(docs, queries.vocabulary))
    documents, all_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = term_weights(documents, holding)
    hits = index.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _search(batches, queries, weights, documents, all_terms, best), HIT_SCHEMA)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)

"""Exact top-k search by inner product, pruned with segment means and deviations."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOP = 5
# Vectors a task holds at a time: a block of queries meets a block of candidates.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 16384
# Segments per vector, coarse to fine.
LEVELS = (4, 16)

FOUND = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a vector's segments, scaled so that their inner product bounds that of the vectors.

    For two segments of length n the product is n times that of the means plus
    that of what remains, which is at most the product of the remainders'
    lengths.
    """
    segments = min(segments, vectors.shape[1])
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    out = []
    for a, b in zip(edges, edges[1:], strict=False):
        part = vectors[:, a:b]
        mean = part.mean(axis=1)
        out += [mean * np.sqrt(b - a), np.sqrt(np.square(part - mean[:, None]).sum(axis=1))]
    return np.column_stack(out)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact best ``top`` candidates of each query, never the query's own row: query places, candidate places, scores.

    A distance is the negative product, so an upper bound of the product is a
    lower bound of the distance. The candidates with the best coarse bounds give
    each query a distance to beat; a finer bound and then the exact product are
    taken only for those that can still beat it.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    levels = [(segment_statistics(queries, n), segment_statistics(candidates, n)) for n in LEVELS]
    for start in range(0, len(queries), 128):
        tile = slice(start, start + 128)
        bound = levels[0][0][tile] @ levels[0][1].T
        own = query_ids[tile, None] == ids
        bound[own] = -np.inf
        first = min(4 * top, len(ids))
        likely = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        exact = np.einsum("qd,qcd->qc", queries[tile], candidates[likely])
        exact[np.take_along_axis(own, likely, axis=1)] = -np.inf
        # Fewer than ``top`` candidates so far: nothing is pruned.
        beat = -np.partition(-exact, top - 1, axis=1)[:, top - 1] if first >= top else np.full(len(exact), -np.inf)
        slack = 1e-9 * (1 + np.abs(bound, where=~own, out=np.zeros_like(bound)))
        q, c = np.nonzero((bound + slack >= beat[:, None]) & ~own)
        for at in range(0, len(q), 1 << 18):
            qs, cs = q[at : at + (1 << 18)], c[at : at + (1 << 18)]
            finer = np.einsum("nd,nd->n", levels[1][0][tile][qs], levels[1][1][cs])
            alive = finer + 1e-9 * (1 + np.abs(finer)) >= beat[qs]
            qs, cs = qs[alive], cs[alive]
            score = np.einsum("nd,nd->n", queries[tile][qs], candidates[cs])
            good = score >= beat[qs]
            found.append((qs[good] + start, cs[good], score[good]))
    q, c, score = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, int)] * 3
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    begins = np.flatnonzero(np.diff(q, prepend=-1))
    rank = np.arange(len(q)) - np.repeat(begins, np.diff(begins, append=len(q)))
    return q[rank < top], c[rank < top], score[rank < top]


def _search(left: pd.DataFrame, right: pd.DataFrame, top: int) -> pd.DataFrame:
    """Best candidates in ``right`` for the queries in ``left``; only vectors of one length are compared."""
    found = []
    for size in left["size"].unique():
        query, other = left[left["size"] == size], right[right["size"] == size]
        if not size or other.empty:
            continue
        a, b = (np.vstack(x["vector"].to_numpy()).astype(np.float64) for x in (query, other))
        query_ids, ids = query["vec_id"].to_numpy(), other["vec_id"].to_numpy()
        q, c, score = best_matches(query_ids, a, ids, b, top)
        found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": score.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the greatest inner product for each row of ``queries`` (vec_id, embedding).

    Components count as floor(256 * x). Blocks of queries meet blocks of
    vectors, each pair in a task of its own, and a query's best of each block
    are ranked together. Ties go to the smaller id, and a query's own row is no
    match.

    Vectors that are null or empty, or hold a null or non-finite component, take
    no part; nor do rows without an id. With repeated ids each row counts, so
    ids can occur twice in an answer. An empty table gives an empty result, and
    further columns are ignored.
    """

    def whole(frame: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("long"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return frame.select(F.col("vec_id").cast("long"), "embedding").where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False))
        ).select("vec_id", vector.alias("vector"), F.size("embedding").alias("size"))

    def blocks(frame: DataFrame, rows: int) -> int:
        return max(1, -(-frame.count() // rows))

    query_blocks, candidate_blocks = blocks(queries, QUERY_BLOCK), max(4, blocks(vectors, CANDIDATE_BLOCK))

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return whole(frame).select(
            "*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other),
        )

    keys = ["query_block", "candidate_block"]
    left = dealt(queries, keys[0], query_blocks, keys[1], candidate_blocks)
    right = dealt(vectors, keys[1], candidate_blocks, keys[0], query_blocks)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda a, b: _search(a, b, top), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))

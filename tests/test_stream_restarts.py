"""Streams fed in two deliveries with a restart between them end exactly like the batch query."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import norm_rows, spark_rows
from tidemark.functions.uuids import is_canonical_uuid
from tidemark.operators import loadlog, loads
from tidemark.streaming import streams


def _deliver(df, folder: str, part: int, parts: int = 2) -> None:
    """Write one share of the rows (by a hash of all columns) as a new file set in the landing folder."""
    share = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    share.write.mode("error").parquet(f"{folder}/delivery={part}")


def _stream(spark, folder: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_load_errors_survive_restart(spark, odd):
    log = spark.read.parquet(f"{odd}/load_log.parquet")
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _deliver(log, landing, 1)
    streams.stream_load_errors(spark, _stream(spark, landing, log.schema), work)
    _deliver(log, landing, 0)  # late rows for runs already counted
    result = streams.stream_load_errors(spark, _stream(spark, landing, log.schema), work)
    expected = loadlog.classify_load_errors(log)
    assert norm_rows(spark_rows(result, expected.columns)) == norm_rows(spark_rows(expected, expected.columns))


def test_tolerant_load_survives_restart(spark, odd):
    posts = spark.read.parquet(f"{odd}/cms_posts.parquet").filter(F.col("env") == "staging")
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _deliver(posts, landing, 0)
    streams.stream_tolerant_load(spark, _stream(spark, landing, posts.schema), f"{work}/a")
    _deliver(posts, landing, 1)
    # The second start resumes from the same checkpoints and sinks.
    result = streams.stream_tolerant_load(spark, _stream(spark, landing, posts.schema), f"{work}/a")
    expected = loads.tolerant_load_counts(posts)
    assert norm_rows(spark_rows(result, expected.columns)) == norm_rows(spark_rows(expected, expected.columns))
    # A third start finds nothing new and writes nothing again.
    streams.stream_tolerant_load(spark, _stream(spark, landing, posts.schema), f"{work}/a")
    target, rejects = (spark.read.parquet(f"{work}/a/{n}") for n in ("target", "rejects"))
    totals = expected.agg(*[F.sum(c) for c in ("accepted", "duplicate_key", "invalid_value", "null_violation")]).first()
    reasons = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert (target.count(), *[reasons.get(k, 0) for k in ("duplicate_key", "invalid_value", "null_violation")]) == tuple(totals)
    assert {r.env for r in target.select("env").distinct().collect()} == {"prod"}
    for c in ("user_created", "user_updated"):
        assert target.where(F.col(c).isNotNull() & ~is_canonical_uuid(c)).isEmpty()


def test_current_posts_survive_late_and_repeated_versions(spark, odd):
    posts = spark.read.parquet(f"{odd}/cms_posts.parquet")
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    last = {}
    for r in posts.collect():
        rank = (max(t for t in (r.date_created, r.date_updated) if t), r.title.encode())
        last[r.project_id, r.env, r.id] = max(rank, last.get((r.project_id, r.env, r.id), rank))
    _deliver(posts, landing, 1)
    streams.stream_current_posts(spark, _stream(spark, landing, posts.schema), work)
    _deliver(posts, landing, 0)
    posts.write.mode("error").parquet(f"{landing}/delivery=again")
    for _ in range(2):
        current = streams.stream_current_posts(spark, _stream(spark, landing, posts.schema), work)
        found = {(r.project_id, r.env, r.id): (max(t for t in (r.date_created, r.date_updated) if t), r.title.encode())
                 for r in current.collect()}
        assert found == last and current.count() == len(last)
    assert current.exceptAll(posts.distinct()).isEmpty()

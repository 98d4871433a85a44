"""Sharding by the hash tree: sizes, slots, movement and weights."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm import sharding


def test_slots_have_no_gaps(odd_documents):
    rows = sharding.shard_documents(odd_documents, 5).collect()
    source = sorted((len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in odd_documents.collect())
    assert sorted((r.size, r.text_crc32) for r in rows) == source
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(20000).withColumn("text", F.lit("x"))
    rows = sharding.shard_documents(ids.withColumnRenamed("id", "doc_id"), 40).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {40}
    assert 350 < len(moved) < 650
    assert {r.shard for r in rows} == set(range(40))


def test_heavier_shard_gains_only_for_itself(spark):
    tree = sharding.even_tree(8)
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in tree]
    rows = spark.range(10000).select(
        sharding.place(F.col("id"), tree).alias("old"), sharding.place(F.col("id"), heavier).alias("new")
    ).collect()
    assert {r.new for r in rows if r.old != r.new} == {5}
    assert abs(sum(r.new == 5 for r in rows) / 10000 - 0.3) < 0.02


def test_empty_table(odd_documents):
    assert sharding.shard_documents(odd_documents.limit(0)).count() == 0

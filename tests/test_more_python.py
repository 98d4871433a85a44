"""More queries against plain-Python versions: current schemas, fleet diffs, drift, closure, estimates."""

from __future__ import annotations

import math
from collections import deque

import pytest

from tests.test_schema_diff_python import py_current, py_diff, py_frames
from tests.test_snapshots_python import py_parse
from tidemark import jobs
from tidemark.functions.uuids import normalize_uuid
from pyspark.sql import functions as F


def usable(r):
    valid, _, d = py_parse(r["doc"])
    return valid and all(k in d for k in ("version", "server", "vendor"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_snapshot(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{root}/schema_snapshots.parquet").collect()
    current = py_current(rows)
    expected = set()
    for (p, e), c in current.items():
        mine = [r for r in rows if (r["project_id"], r["env"]) == (p, e)]
        newer = sum(1 for r in mine if r["taken_at"] > c["taken_at"] and not usable(r))
        expected.add((p, e, c["snapshot_id"], len(mine), newer))
    got = {(r["project_id"], r["env"], r["snapshot_id"], r["snapshots"], r["unusable_newer"])
           for r in jobs.latest_snapshot(spark, root).collect()}
    assert got == expected


def test_fleet_diff_summary(spark, sf001):
    current = py_current(spark.read.parquet(f"{sf001}/schema_snapshots.parquet").collect())
    expected = set()
    for (p, e), src in current.items():
        if e != "staging":
            continue
        for (p2, e2), tgt in current.items():
            if p2 == p and e2 != "staging":
                d = py_diff(src, tgt)
                n = {k: sum(1 for x in d if x[0] == k) for k in ("collections", "fields", "relations")}
                total = sum(n.values())
                expected.add((p, e2, n["collections"], n["fields"], n["relations"], total, total == 0))
    got = {(r["project_id"], r["target_env"], r["collections"], r["fields"], r["relations"], r["total"],
            r["identical"]) for r in jobs.fleet_diff_summary(spark, sf001).collect()}
    assert got == expected


def test_snapshot_drift_history(spark, sf001):
    rows = [r for r in spark.read.parquet(f"{sf001}/schema_snapshots.parquet").collect() if usable(r)]
    expected = set()
    by_env = {}
    for r in rows:
        by_env.setdefault((r["project_id"], r["env"]), []).append(r)
    for (p, e), snaps in by_env.items():
        snaps.sort(key=lambda r: (r["taken_at"], r["snapshot_id"]))
        for prev, cur in zip(snaps, snaps[1:]):
            d = py_diff(cur, prev, include_system=True)
            def c(k, ch=None, d=d):
                return sum(1 for x in d if x[0] == k and (ch is None or x[3] == ch))

            expected.add((p, e, cur["snapshot_id"], prev["snapshot_id"], c("fields", "add"), c("fields", "drop"),
                          c("fields", "alter"), c("collections", "add"), c("collections", "drop"), c("relations")))
    cols = ["project_id", "env", "snapshot_id", "previous_snapshot_id", "fields_added", "fields_dropped",
            "fields_altered", "collections_added", "collections_dropped", "relations_changed"]
    got = {tuple(r[c] for c in cols) for r in jobs.snapshot_drift_history(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reference_closure(spark, request, folder):
    root = request.getfixturevalue(folder)
    current = py_current(spark.read.parquet(f"{root}/schema_snapshots.parquet").collect())
    expected = set()
    for (p, e), row in current.items():
        edges = {}
        for (c, _), (related, _) in py_frames(row)[2].items():
            if related is not None:
                edges.setdefault(c, set()).add(related)
        for start in edges:
            seen, queue = {}, deque((n, 1) for n in edges[start])
            while queue:
                node, depth = queue.popleft()
                if node in seen:
                    continue
                seen[node] = depth
                queue.extend((n, depth + 1) for n in edges.get(node, ()))
            expected |= {(p, e, start, n, d) for n, d in seen.items()}
    got = {(r["project_id"], r["env"], r["collection"], r["depends_on"], r["depth"])
           for r in jobs.reference_closure(spark, root).collect()}
    assert got == expected


def test_estimates_within_bounds(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/cms_posts.parquet")
    exact = {(r["project_id"], r["env"]): r["n"] for r in posts.groupBy("project_id", "env").agg(
        F.countDistinct(normalize_uuid(F.col("user_created"))).alias("n")).collect()}
    for r in jobs.approx_distinct_refs(spark, sf001).filter("column_name = 'user_created'").collect():
        assert abs(r["distinct_refs"] - exact[(r["project_id"], r["env"])]) <= 0.05 * exact[(r["project_id"], r["env"])]
    lengths = {}
    for r in posts.filter(F.col("body").isNotNull()).select("project_id", "env", "body").collect():
        lengths.setdefault((r["project_id"], r["env"]), []).append(len(r["body"]))
    for r in jobs.approx_body_length_quantiles(spark, sf001).collect():
        values = sorted(lengths.get((r["project_id"], r["env"]), []))
        assert r["bodies"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.99, r["p99"])):
            exact_q = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got - exact_q) <= 0.05 * exact_q

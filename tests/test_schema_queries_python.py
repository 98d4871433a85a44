"""Queries over current schemas against plain-Python versions built from the same documents."""

from __future__ import annotations

import pytest

from tests.test_schema_diff_python import py_current, py_frames
from tidemark import jobs
from tidemark.operators.policy import protected_names, scrub_exempt, system_tables


def schema_key(row):
    collections, fields, rels = py_frames(row)
    return (frozenset(collections), frozenset(fields.items()), frozenset(rels.items()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identical_schema_groups(spark, request, folder):
    root = request.getfixturevalue(folder)
    current = py_current(spark.read.parquet(f"{root}/schema_snapshots.parquet").collect())
    groups = {}
    for env, row in current.items():
        groups.setdefault(schema_key(row), []).append(env)
    expected = set()
    for members in groups.values():
        leader = min(f"p{p}/{e}" for p, e in members)
        expected |= {(p, e, len(members), leader) for p, e in members}
    got = {(r["project_id"], r["env"], r["group_size"], r["group_leader"])
           for r in jobs.identical_schema_groups(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_find_user_refs(spark, request, folder):
    root = request.getfixturevalue(folder)
    current = py_current(spark.read.parquet(f"{root}/schema_snapshots.parquet").collect())
    exempt = set(scrub_exempt())
    expected = set()
    for (p, e), row in current.items():
        _, fields, _ = py_frames(row)
        by_collection = {}
        for c, f in fields:
            if c not in exempt and f in ("user_created", "user_updated"):
                by_collection.setdefault(c, set()).add(f)
        expected |= {(p, e, c, "user_created" in fs, "user_updated" in fs) for c, fs in by_collection.items()}
    got = {(r["project_id"], r["env"], r["collection"], r["has_user_created"], r["has_user_updated"])
           for r in jobs.find_user_refs(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classify_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    current = py_current(spark.read.parquet(f"{root}/schema_snapshots.parquet").collect())
    protected = set(protected_names("content"))
    expected = set()
    for (p, e), row in current.items():
        if e != "staging" or (p, "prod") not in current:
            continue
        src = py_frames(row)[0] | set(system_tables())
        tgt = py_frames(current[(p, "prod")])[0] | set(system_tables())
        classes = {"protected": [], "shared": [], "source_only": [], "target_only": []}
        for t in src | tgt:
            cls = ("protected" if t in protected else "shared" if t in src and t in tgt
                   else "source_only" if t in src else "target_only")
            classes[cls].append(t)
        names = {c: sorted(v, key=lambda s: s.encode()) for c, v in classes.items()}
        expected |= {(p, c, " ".join(v), len(v)) for c, v in names.items()}
    got = {(r["project_id"], r["class"], r["tables"], r["n"]) for r in jobs.classify_tables(spark, root).collect()}
    assert got == expected

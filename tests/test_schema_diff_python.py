"""The staging-to-prod schema diff against a plain-Python diff of the same documents."""

from __future__ import annotations

import pytest

from tests.test_snapshots_python import py_fields, py_parse
from tidemark import jobs

ATTRS = slice(4, 12)


def py_current(rows):
    """(project_id, env) -> snapshot row of the newest usable snapshot."""
    best = {}
    for r in rows:
        valid, _, d = py_parse(r["doc"])
        if not (valid and all(k in d for k in ("version", "server", "vendor"))):
            continue
        k = (r["project_id"], r["env"])
        if k not in best or (r["taken_at"], r["snapshot_id"]) > (best[k]["taken_at"], best[k]["snapshot_id"]):
            best[k] = r
    return best


def py_frames(row):
    _, _, d = py_parse(row["doc"])
    cols = d.get("collections") if isinstance(d.get("collections"), list) else []
    collections = {e["collection"] for e in cols if isinstance(e, dict) and isinstance(e.get("collection"), str)}
    fields = {(f[1], f[2]): f[ATTRS] for f in py_fields([row])}
    rels = {}
    for e in d.get("relations") if isinstance(d.get("relations"), list) else []:
        if isinstance(e, dict) and isinstance(e.get("collection"), str) and isinstance(e.get("field"), str):
            s = e.get("schema") if isinstance(e.get("schema"), dict) else {}
            rels.setdefault((e["collection"], e["field"]), (e.get("related_collection"), s.get("foreign_key_column")))
    return collections, fields, rels


def py_diff(src, tgt, include_system=False):
    out = set()
    sc, sf, sr = py_frames(src)
    tc, tf, tr = py_frames(tgt)

    def keep(collection):
        return include_system or not collection.startswith("sys_")

    for c in {c for c in sc ^ tc if keep(c)}:
        out.add(("collections", c, None, "add" if c in sc else "drop"))
    for kind, s, t in (("fields", sf, tf), ("relations", sr, tr)):
        for k in {k for k in set(s) | set(t) if keep(k[0])}:
            if k not in t:
                out.add((kind, k[0], k[1], "add"))
            elif k not in s:
                out.add((kind, k[0], k[1], "drop"))
            elif s[k] != t[k]:
                out.add((kind, k[0], k[1], "alter"))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schema_diff_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    current = py_current(spark.read.parquet(f"{root}/schema_snapshots.parquet").collect())
    expected = set()
    for (project, env), row in current.items():
        if env == "staging" and (project, "prod") in current:
            expected |= {(project, *d) for d in py_diff(row, current[(project, "prod")])}
    got = {(r["project_id"], r["kind"], r["collection"], r["field"], r["change"])
           for r in jobs.schema_diff_job(spark, root).collect()}
    assert got == expected


def test_changes_describe_the_sides_that_exist(spark, sf001):
    for row in jobs.schema_diff_job(spark, sf001).collect():
        assert (row["before"] is None) == (row["change"] == "add")
        assert (row["after"] is None) == (row["change"] == "drop")


def test_stored_drops_have_a_number(spark, sf001):
    for row in jobs.withheld_drops(spark, sf001).collect():
        if row["collection"] in ("posts", "posts_translations") and row["field"] is None:
            assert row["values"] is not None

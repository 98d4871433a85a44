"""Content-mode replace against a plain-Python version: each table's fate and row count."""

from __future__ import annotations

from tests.test_schema_diff_python import py_current, py_frames
from tidemark import jobs
from tidemark.operators.policy import protected_names, system_tables
from tidemark.sources.fleet import STORED_TABLES


def test_replace_tables(spark, sf001):
    current = py_current(spark.read.parquet(f"{sf001}/schema_snapshots.parquet").collect())
    registry = {(r["project_id"], r["env"]) for r in spark.read.parquet(f"{sf001}/env_registry.parquet").collect()}
    projects = {p for p, e in registry if e == "staging" and (p, "prod") in registry}
    stored = {}
    for name, dataset in STORED_TABLES.items():
        for r in spark.read.parquet(f"{sf001}/{dataset}.parquet").select("project_id", "env", "id").collect():
            stored.setdefault((name, r["project_id"], r["env"]), []).append(r["id"])
    protected = set(protected_names("content"))
    expected = set()
    for p in projects:
        sides = {}
        for env in ("staging", "prod"):
            row = current.get((p, env))
            sides[env] = (py_frames(row)[0] if row else set()) | set(system_tables())
        for t in sides["staging"] | sides["prod"]:
            action = ("kept" if t in protected else "replaced" if t in sides["staging"] and t in sides["prod"]
                      else "created" if t in sides["staging"] else "dropped")
            if t not in STORED_TABLES:
                rows = None
            elif action == "kept":
                rows = len(stored.get((t, p, "prod"), []))
            elif action == "dropped":
                rows = 0
            else:
                ids = stored.get((t, p, "staging"), [])
                rows = len({i for i in ids if i is not None}) + sum(1 for i in ids if i is None)
            expected.add((p, t, action, rows))
    got = {(r["project_id"], r["table_name"], r["action"], r["rows_after"]) for r in jobs.replace_tables(spark, sf001).collect()}
    assert got == expected

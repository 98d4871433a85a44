"""Schema mode's change counts against the Python diff of each request's two current schemas."""

from __future__ import annotations

from tests.test_schema_diff_python import py_current, py_diff
from tidemark import jobs
from tidemark.plans import migrate


def test_changes_and_withheld(spark, sf001):
    current = py_current(spark.read.parquet(f"{sf001}/schema_snapshots.parquet").collect())
    reqs = {r["request_id"]: r for r in jobs.validate_requests(spark, sf001).collect()
            if r["verdict"] == "ok" and r["mode"] == "schema"}
    got = {r["request_id"]: r for r in migrate.migrate_schema_job(spark, sf001).collect()}
    assert set(got) == set(reqs)
    for rid, req in reqs.items():
        s, t = current.get((req["project_id"], req["source_env"])), current.get((req["project_id"], req["target_env"]))
        row = got[rid]
        if s is None or t is None:
            assert row["status"] == "failed" and row["changes"] is None
            continue
        diff = py_diff(s, t)
        drops = sum(1 for d in diff if d[3] == "drop")
        assert row["changes"] == len(diff)
        assert row["withheld"] == (0 if req["allow_drop"] else drops)
        assert (row["status"] == "unchanged") == (len(diff) == 0)

"""The queue gives every request the status its own mode gives it; bad requests are rejected."""

from __future__ import annotations

from tidemark import jobs
from tidemark.plans import migrate


def test_queue_statuses_follow_modes(spark, sf001):
    verdicts = {r["request_id"]: r for r in jobs.validate_requests(spark, sf001).collect()}
    by_mode = {}
    for job in (migrate.migrate_schema_job, migrate.migrate_full_job, migrate.migrate_content_job):
        by_mode.update({r["request_id"]: r["status"] for r in job(spark, sf001).collect()})
    rows = migrate.run_migration_queue_job(spark, sf001).collect()
    assert {r["request_id"] for r in rows} == set(verdicts)
    for r in rows:
        v = verdicts[r["request_id"]]
        assert (r["mode"], r["verdict"]) == (v["mode"], v["verdict"])
        assert r["status"] == ("rejected" if v["verdict"] != "ok" else by_mode[r["request_id"]])

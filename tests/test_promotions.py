"""Properties of writes: backups round-trip, migrations keep protected rows, streams equal batches."""

from __future__ import annotations

from tests.compare import norm_rows, spark_rows
from tidemark import jobs
from tidemark.plans import migrate
from tidemark.streaming import streams


def test_restore_round_trips(spark, sf001):
    rows = jobs.restore_backup(spark, sf001).collect()
    assert rows and all(r["identical"] and r["backed_up"] == r["restored"] for r in rows)


def test_content_migration_keeps_users_and_settings(spark, sf001):
    rows = jobs.validate_preserved(spark, sf001).collect()
    assert rows and all(r["users_unchanged"] and r["settings_unchanged"] for r in rows)


def test_resume_equals_uninterrupted_run(spark, sf001):
    once = migrate.run_migration_queue_job(spark, sf001)
    resumed = migrate.resume_migration_job(spark, sf001, stop_after=2)
    cols = once.columns
    assert norm_rows(spark_rows(once, cols)) == norm_rows(spark_rows(resumed, cols))


def test_streams_equal_batches(spark, odd):
    pairs = [
        (streams.stream_load_errors_job, jobs.classify_load_errors),
        (streams.stream_request_queue_job, jobs.validate_requests),
        (streams.stream_tolerant_load_job, jobs.tolerant_load),
        (streams.stream_scrub_load_job, jobs.scrub_user_refs),
    ]
    for stream_job, batch_job in pairs:
        s, b = stream_job(spark, odd), batch_job(spark, odd)
        assert norm_rows(spark_rows(s, b.columns)) == norm_rows(spark_rows(b, b.columns)), stream_job.__name__


def test_stream_dangling_refs_equals_batch_relation(spark, odd):
    s = streams.stream_dangling_refs_job(spark, odd)
    b = jobs.dangling_refs(spark, odd).filter("column_name = 'image'")
    assert norm_rows(spark_rows(s, b.columns)) == norm_rows(spark_rows(b, b.columns))


def test_breakdown_parts_add_up(spark, odd):
    for r in jobs.ref_breakdown(spark, odd).collect():
        assert r["nulls"] + r["malformed"] + r["working"] + r["dangling"] == r["rows"]

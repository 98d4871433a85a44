"""Queue runs that stop anywhere, and the replay against running requests one by one. The fleet is made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from tidemark.operators import counts
from tidemark.plans import migrate
from tidemark.session import materialize, new_run_dir
from tidemark.sources.fleet import Fleet

DAY = datetime(2025, 3, 1)
ENVS = ("dev", "staging", "prod")
UUID = "00000000-0000-4000-8000-00000000000{}"
# (request, source, target, mode, allow_drop); each builds on what earlier ones left.
QUEUE = [
    (1, "dev", "staging", "content", False), (2, "staging", "prod", "full", True), (3, "dev", "prod", "schema", False),
    (4, "prod", "dev", "content", False), (5, "staging", "dev", "schema", True), (6, "dev", "dev", "full", False),
]


def document(fields):
    """A schema document whose posts have the given extra fields."""
    posts = {"id": ("bigint", None), "title": ("text", None), "price": ("numeric", 12), **fields}
    return json.dumps({"version": 1, "server": "x", "vendor": "postgres",
        "collections": [{"collection": c} for c in ("posts", "posts_translations", *(["tags"] if fields else []))],
        "fields": [{"collection": "posts", "field": f, "type": t, "schema": {"data_type": t, "numeric_precision": p, "numeric_scale": 2 if p else None}}
                   for f, (t, p) in posts.items()],
        "relations": [{"collection": "sys_users", "field": "tag", "related_collection": "tags", "schema": {}}] if fields else []})


@pytest.fixture(scope="module")
def fleet_root(spark):
    root = new_run_dir(spark, "made-up-fleet")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    write("env_registry", [(1, e, f"db/{e}") for e in ENVS], "project_id long, env string, db_location string")
    write("migration_requests", [(r, 1, s.upper(), t, m, a, DAY + timedelta(days=r), "x") for r, s, t, m, a in QUEUE],
          "request_id long, project_id long, source_env string, target_env string, mode string, allow_drop boolean, requested_at timestamp, run_id string")
    docs = [document({}), document({"legacy_code": ("text", None)}), document({"priority": ("text", None)})]
    write("schema_snapshots", [(k, 1, e, DAY, d) for k, (e, d) in enumerate(zip(ENVS, docs), 1)],
          "snapshot_id long, project_id long, env string, taken_at timestamp, doc string")
    posts = [(i, 1, e, f"{e} {i}", 1.005 * i, "old" if e == "staging" else None, "high" if e == "prod" else None, UUID.format(1), None)
             for k, e in enumerate(ENVS) for i in range(1, 4 + k)]
    posts += [posts[0], (1, 1, "dev", "another version", 1.0, None, None, None, None)]
    write("cms_posts", posts, "id long, project_id long, env string, title string, price double, legacy_code string, priority string, user_created string, user_updated string")
    write("cms_post_translations", [(i, 1, e, i, UUID.format(i).upper()) for e in ENVS for i in range(1, 4)],
          "id long, project_id long, env string, posts_id long, image string")
    write("cms_users", [(UUID.format(1), 1, e, f"{e}@example.com") for e in ENVS], "id string, project_id long, env string, email string")
    write("cms_settings", [(1, 1, e) for e in ENVS], "id int, project_id long, env string")
    write("cms_files", [(UUID.format(i), 1, e, None) for k, e in enumerate(ENVS) for i in range(1, 2 + k)],
          "id string, project_id long, env string, uploaded_by string")
    return root


@pytest.fixture(scope="module")
def whole_run(spark, fleet_root):
    """A queue run without a stop: its folder and its rows."""
    work = new_run_dir(spark, "queue")
    return work, sorted(map(tuple, migrate.run_queue(spark, Fleet(spark, fleet_root), work).collect()))


def contents(tables):
    return {n: sorted(map(str, df.select(sorted(df.columns)).collect())) for n, df in tables.items()}


def test_later_waves_read_their_environments_only(spark):
    # Made-up queue: project 1 promotes to b twice, project 2 once.
    queue = [(1, 1, "a", "b"), (2, 1, "a", "b"), (3, 2, "a", "b")]
    pending = spark.createDataFrame([(*r, DAY + timedelta(days=r[0])) for r in queue],
                                    "request_id long, project_id long, source_env string, target_env string, requested_at timestamp")
    waves = migrate.queue_waves(pending)
    assert [{r.request_id for r in w.collect()} for w in waves] == [{1, 3}, {2}]
    posts = spark.createDataFrame([(i, p, e) for i in (1, 2) for p in (1, 2) for e in "abc"], "id long, project_id long, env string")
    later = migrate._kept_for_later({"posts": posts}, waves)["posts"]
    assert sorted(map(tuple, later.collect())) == [(i, 1, e, 1) for i in (1, 2) for e in "ab"]


def test_last_success_per_target(spark, fleet_root):
    rows = {r.env: r for r in migrate.stale_targets_job(spark, fleet_root).collect()}
    assert rows["prod"].last_success == DAY + timedelta(days=3) and rows["prod"].age_seconds == 3 * 86400
    assert set(rows) == {"dev", "staging", "prod"}

"""A backup that stops half-way must not block the next run. The rows are made up for the test."""

from __future__ import annotations

import pytest

from tidemark.plans import promotion
from tidemark.session import new_run_dir
from tidemark.sources import sinks


def test_stopped_backup_starts_again(spark, monkeypatch):
    posts = spark.createDataFrame([(1, "prod", 5, "a"), (2, "prod", 6, "b")], "project_id long, env string, id long, title string")
    envs = posts.select("project_id", "env")
    dest = new_run_dir(spark, "backup-test")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "manifest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            promotion.backup_once(spark, {"posts": posts}, envs, dest)
    first = promotion.backup_once(spark, {"posts": posts}, envs, dest)
    assert spark.read.parquet(f"{first.path}/posts").count() == 2
    assert promotion.backup_once(spark, {"posts": posts.limit(0)}, envs, dest).path == first.path

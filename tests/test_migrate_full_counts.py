"""Full mode's counts for completed requests, recomputed in DuckDB from the given tables."""

from __future__ import annotations

import duckdb

from tidemark import jobs
from tidemark.plans import migrate

NORM = "lower(replace(regexp_replace({c}, '^\\{{(.*)\\}}$', '\\1'), '-', ''))"
VALID = "regexp_full_match(replace(regexp_replace({c}, '^\\{{(.*)\\}}$', '\\1'), '-', ''), '[0-9a-fA-F]{{32}}')"


def expected_counts(root: str, project: int, s: str, t: str) -> tuple:
    con = duckdb.connect()
    for name in ("cms_posts", "cms_post_translations", "cms_users", "cms_settings", "cms_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    q = f"""
    WITH tr AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY posts_id NULLS FIRST, languages_code NULLS FIRST,
                                     title NULLS FIRST, image NULLS FIRST) AS rn
        FROM cms_post_translations WHERE project_id = {project} AND env = '{s}' AND id IS NOT NULL
      ) WHERE rn = 1
    ), f AS (
      SELECT DISTINCT {NORM.format(c='id')} AS u FROM cms_files
      WHERE project_id = {project} AND env = '{t}' AND {VALID.format(c='id')}
    )
    SELECT
      (SELECT count(DISTINCT id) FROM cms_posts WHERE project_id = {project} AND env = '{s}'),
      (SELECT count(*) FROM tr),
      (SELECT count(*) FROM cms_users WHERE project_id = {project} AND env = '{t}'),
      (SELECT count(*) FROM cms_settings WHERE project_id = {project} AND env = '{t}'),
      (SELECT count(*) FROM cms_files WHERE project_id = {project} AND env = '{t}'),
      (SELECT count(*) FROM tr WHERE image IS NOT NULL AND {VALID.format(c='image')}
         AND {NORM.format(c='image')} IN (SELECT u FROM f)),
      (SELECT count(*) FROM tr WHERE image IS NOT NULL AND NOT ({VALID.format(c='image')}
         AND {NORM.format(c='image')} IN (SELECT u FROM f)))
    """
    return tuple(con.execute(q).fetchall()[0])


def test_full_mode_counts(spark, sf001):
    reqs = {r["request_id"]: r for r in jobs.validate_requests(spark, sf001).collect()
            if r["verdict"] == "ok" and r["mode"] == "full"}
    rows = migrate.migrate_full_job(spark, sf001).collect()
    assert {r["request_id"] for r in rows} == set(reqs)
    figures = ("posts", "translations", "users", "settings", "files", "working", "dangling")
    for r in rows:
        if r["status"] == "failed":
            assert all(r[c] is None for c in figures)
            continue
        req = reqs[r["request_id"]]
        assert tuple(r[c] for c in figures) == expected_counts(sf001, req["project_id"], req["source_env"],
                                                               req["target_env"])

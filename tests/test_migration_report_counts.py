"""The content migration report's figures, recomputed in DuckDB from the given tables."""

from __future__ import annotations

import duckdb

from tests.test_migrate_full_counts import NORM, VALID
from tidemark import jobs


def test_migration_report(spark, sf001):
    con = duckdb.connect()
    for name in ("env_registry", "cms_post_translations", "cms_users", "cms_settings", "cms_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    q = f"""
    WITH p AS (
      SELECT s.project_id FROM env_registry s JOIN env_registry t ON t.project_id = s.project_id
      WHERE s.env = 'staging' AND t.env = 'prod'
    ), tr AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, id ORDER BY posts_id NULLS FIRST,
          languages_code NULLS FIRST, title NULLS FIRST, image NULLS FIRST) AS rn
        FROM cms_post_translations WHERE env = 'staging' AND id IS NOT NULL
      ) WHERE rn = 1
    ), f AS (
      SELECT DISTINCT project_id, {NORM.format(c='id')} AS u FROM cms_files
      WHERE env = 'staging' AND {VALID.format(c='id')}
    )
    SELECT p.project_id,
      (SELECT count(*) FROM cms_users u WHERE u.project_id = p.project_id AND u.env = 'prod'),
      (SELECT count(*) FROM cms_settings s WHERE s.project_id = p.project_id AND s.env = 'prod'),
      (SELECT count(DISTINCT id) FROM cms_files x WHERE x.project_id = p.project_id AND x.env = 'staging'),
      (SELECT count(*) FROM tr WHERE tr.project_id = p.project_id AND image IS NOT NULL
         AND {VALID.format(c='image')} AND EXISTS (SELECT 1 FROM f WHERE f.project_id = tr.project_id
         AND f.u = {NORM.format(c='tr.image')}))
    FROM p
    """
    expected = set(tuple(r) for r in con.execute(q).fetchall())
    got = {(r["project_id"], r["users"], r["settings"], r["files"], r["working"])
           for r in jobs.migration_report(spark, sf001).collect()}
    assert got == expected

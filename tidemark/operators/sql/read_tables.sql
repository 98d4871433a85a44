WITH c AS (
  SELECT project_id, env, 'posts' AS table_name, count(*) AS n FROM cms_posts GROUP BY ALL
  UNION ALL SELECT project_id, env, 'posts_translations', count(*) FROM cms_post_translations GROUP BY ALL
  UNION ALL SELECT project_id, env, 'sys_files', count(*) FROM cms_files GROUP BY ALL
), t AS (SELECT unnest(['posts', 'posts_translations', 'sys_files']) AS table_name)
SELECT r.project_id, r.env, t.table_name, coalesce(c.n, 0) AS rows
FROM env_registry r CROSS JOIN t
LEFT JOIN c ON c.project_id = r.project_id AND c.env = r.env AND c.table_name = t.table_name

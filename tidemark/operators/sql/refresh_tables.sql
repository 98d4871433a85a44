WITH pairs AS (
  SELECT s.project_id FROM env_registry s JOIN env_registry t ON t.project_id = s.project_id
  WHERE s.env = 'staging' AND t.env = 'prod'
), counts AS (
  SELECT project_id, env, 'posts' AS table_name, count(*) AS n,
         count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) AS ids FROM cms_posts GROUP BY ALL
  UNION ALL SELECT project_id, env, 'posts_translations', count(*),
         count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) FROM cms_post_translations GROUP BY ALL
  UNION ALL SELECT project_id, env, 'sys_users', count(*), NULL FROM cms_users GROUP BY ALL
  UNION ALL SELECT project_id, env, 'sys_settings', count(*), NULL FROM cms_settings GROUP BY ALL
  UNION ALL SELECT project_id, env, 'sys_files', count(*), NULL FROM cms_files GROUP BY ALL
), names AS (
  SELECT unnest(['posts', 'posts_translations', 'sys_users', 'sys_settings', 'sys_files']) AS table_name
)
SELECT p.project_id, n.table_name, coalesce(b.n, 0) AS rows_before,
  CASE WHEN n.table_name IN ('posts', 'posts_translations') THEN coalesce(s.ids, 0) ELSE coalesce(b.n, 0) END AS rows_after
FROM pairs p CROSS JOIN names n
LEFT JOIN counts b ON b.project_id = p.project_id AND b.env = 'prod' AND b.table_name = n.table_name
LEFT JOIN counts s ON s.project_id = p.project_id AND s.env = 'staging' AND s.table_name = n.table_name

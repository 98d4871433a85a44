SELECT r.project_id, r.env, 'posts' AS table_name,
  coalesce((SELECT max(id) FROM cms_posts p WHERE p.project_id = r.project_id AND p.env = r.env), 0) + 1 AS next_id
FROM env_registry r
UNION ALL
SELECT r.project_id, r.env, 'posts_translations',
  coalesce((SELECT max(id) FROM cms_post_translations p WHERE p.project_id = r.project_id AND p.env = r.env), 0) + 1
FROM env_registry r

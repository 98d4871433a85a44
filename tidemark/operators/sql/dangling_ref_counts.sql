WITH d AS (
WITH norm_posts AS (
  SELECT project_id, env, id, user_created, user_updated,
    replace(regexp_replace(user_created, '^\{(.*)\}$', '\1'), '-', '') AS dc,
    replace(regexp_replace(user_updated, '^\{(.*)\}$', '\1'), '-', '') AS du
  FROM cms_posts
), ud AS (
  SELECT project_id, env, replace(regexp_replace(id, '^\{(.*)\}$', '\1'), '-', '') AS d FROM cms_users
), users AS (
  SELECT DISTINCT project_id, env, lower(d) AS u FROM ud WHERE regexp_full_match(d, '[0-9a-fA-F]{32}')
), fd AS (
  SELECT project_id, env, replace(regexp_replace(id, '^\{(.*)\}$', '\1'), '-', '') AS d FROM cms_files
), files AS (
  SELECT DISTINCT project_id, env, lower(d) AS u FROM fd WHERE regexp_full_match(d, '[0-9a-fA-F]{32}')
), td AS (
  SELECT project_id, env, id, image, posts_id, replace(regexp_replace(image, '^\{(.*)\}$', '\1'), '-', '') AS d
  FROM cms_post_translations
)
SELECT project_id, env, 'posts' AS table_name, 'user_created' AS column_name, id AS row_id, user_created AS value
FROM norm_posts p WHERE user_created IS NOT NULL AND NOT (regexp_full_match(dc, '[0-9a-fA-F]{32}') AND EXISTS (
  SELECT 1 FROM users u WHERE u.project_id = p.project_id AND u.env = p.env AND u.u = lower(p.dc)))
UNION ALL
SELECT project_id, env, 'posts', 'user_updated', id, user_updated
FROM norm_posts p WHERE user_updated IS NOT NULL AND NOT (regexp_full_match(du, '[0-9a-fA-F]{32}') AND EXISTS (
  SELECT 1 FROM users u WHERE u.project_id = p.project_id AND u.env = p.env AND u.u = lower(p.du)))
UNION ALL
SELECT project_id, env, 'posts_translations', 'image', id, image
FROM td t WHERE image IS NOT NULL AND NOT (regexp_full_match(d, '[0-9a-fA-F]{32}') AND EXISTS (
  SELECT 1 FROM files f WHERE f.project_id = t.project_id AND f.env = t.env AND f.u = lower(t.d)))
UNION ALL
SELECT project_id, env, 'posts_translations', 'posts_id', id, CAST(posts_id AS VARCHAR)
FROM td t WHERE posts_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cms_posts p WHERE p.project_id = t.project_id AND p.env = t.env AND p.id = t.posts_id)
)
SELECT project_id, env, table_name, column_name, count(*) AS dangling,
  count(DISTINCT value) AS distinct_values
FROM d GROUP BY ALL

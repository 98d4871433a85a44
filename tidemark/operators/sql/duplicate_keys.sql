WITH p AS (
  SELECT project_id, env, 'posts' AS table_name, id, count(*) AS copies,
    count(DISTINCT (id, project_id, env, status, title, slug, body, price, priority, legacy_code, sort, date_created,
                    date_updated, user_created, user_updated)) AS versions
  FROM cms_posts GROUP BY project_id, env, id
), t AS (
  SELECT project_id, env, 'posts_translations' AS table_name, id, count(*) AS copies,
    count(DISTINCT (id, project_id, env, posts_id, languages_code, title, image)) AS versions
  FROM cms_post_translations GROUP BY project_id, env, id
)
SELECT * FROM p WHERE copies > 1 UNION ALL SELECT * FROM t WHERE copies > 1

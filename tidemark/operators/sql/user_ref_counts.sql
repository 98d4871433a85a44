SELECT project_id, env, count(*) AS rows,
  count(user_created) AS with_created, count(user_updated) AS with_updated,
  count(*) FILTER (WHERE user_created IS NOT NULL OR user_updated IS NOT NULL) AS affected
FROM cms_posts GROUP BY project_id, env

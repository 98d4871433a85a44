WITH pd AS (
  SELECT project_id, replace(regexp_replace(user_created, '^\{(.*)\}$', '\1'), '-', '') AS digits
  FROM cms_posts WHERE env = 'staging' AND user_created IS NOT NULL
), p AS (
  SELECT project_id, lower(digits) AS u FROM pd WHERE regexp_full_match(digits, '[0-9a-fA-F]{32}')
), ud AS (
  SELECT project_id, replace(regexp_replace(id, '^\{(.*)\}$', '\1'), '-', '') AS digits FROM cms_users WHERE env = 'prod'
), u AS (
  SELECT project_id, lower(digits) AS u FROM ud WHERE regexp_full_match(digits, '[0-9a-fA-F]{32}')
)
SELECT project_id,
  substr(u, 1, 8) || '-' || substr(u, 9, 4) || '-' || substr(u, 13, 4) || '-' || substr(u, 17, 4) || '-' || substr(u, 21, 12) AS user_id,
  count(*) AS posts
FROM p WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.project_id = p.project_id AND u.u = p.u)
GROUP BY ALL

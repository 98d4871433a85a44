WITH td AS (SELECT *, replace(regexp_replace(image, '^\{(.*)\}$', '\1'), '-', '') AS digits FROM cms_post_translations),
t AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN lower(digits) END AS u FROM td),
fd AS (SELECT *, replace(regexp_replace(id, '^\{(.*)\}$', '\1'), '-', '') AS digits FROM cms_files),
f AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN lower(digits) END AS u FROM fd)
SELECT e.project_id, e.env, coalesce(w.working, 0) AS working
FROM (SELECT DISTINCT project_id, env FROM cms_post_translations) e
LEFT JOIN (
  SELECT t.project_id, t.env, count(*) AS working
  FROM t JOIN f ON f.project_id = t.project_id AND f.env = t.env AND f.u = t.u
  GROUP BY ALL
) w ON w.project_id = e.project_id AND w.env = e.env

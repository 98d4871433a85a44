WITH td AS (SELECT *, replace(regexp_replace(image, '^\{(.*)\}$', '\1'), '-', '') AS digits FROM cms_post_translations),
t AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN lower(digits) END AS u FROM td),
fd AS (SELECT *, replace(regexp_replace(id, '^\{(.*)\}$', '\1'), '-', '') AS digits FROM cms_files),
f AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN lower(digits) END AS u FROM fd),
c AS (
  SELECT t.project_id,
    CASE WHEN t.image IS NULL THEN 'nulls' WHEN t.u IS NULL THEN 'malformed'
         WHEN EXISTS (SELECT 1 FROM f WHERE f.project_id = t.project_id AND f.env = 'prod' AND f.u = t.u) THEN 'working'
         ELSE 'dangling' END AS cls
  FROM t WHERE t.env = 'staging'
)
SELECT project_id, count(*) AS rows,
  count(*) FILTER (WHERE cls = 'nulls') AS nulls, count(*) FILTER (WHERE cls = 'malformed') AS malformed,
  count(*) FILTER (WHERE cls = 'working') AS working, count(*) FILTER (WHERE cls = 'dangling') AS dangling
FROM c GROUP BY ALL

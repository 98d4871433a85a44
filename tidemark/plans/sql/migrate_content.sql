WITH r AS (
  SELECT request_id, any_value(project_id) AS project_id,
         any_value(lower(trim(source_env))) AS s, any_value(lower(trim(target_env))) AS t,
         any_value(coalesce(lower(trim(mode)), 'schema')) AS mode
  FROM migration_requests GROUP BY request_id
), reg AS (
  SELECT project_id, env, regexp_replace(lower(db_location), '/+$', '') AS loc FROM env_registry
), ok AS (
  SELECT r.request_id, r.project_id, r.s, r.t FROM r
  JOIN reg a ON a.project_id = r.project_id AND a.env = r.s
  JOIN reg b ON b.project_id = r.project_id AND b.env = r.t
  WHERE r.mode = 'content' AND r.s <> r.t AND a.loc <> b.loc
), p AS (
  SELECT ok.request_id, x.id,
    CASE WHEN x.id IS NULL THEN 'null_violation'
         WHEN (x.user_created IS NOT NULL AND NOT regexp_full_match(
                 replace(regexp_replace(x.user_created, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}'))
           OR (x.user_updated IS NOT NULL AND NOT regexp_full_match(
                 replace(regexp_replace(x.user_updated, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}'))
         THEN 'invalid_value' END AS reason
  FROM ok JOIN cms_posts x ON x.project_id = ok.project_id AND x.env = ok.s
), tr AS (
  SELECT ok.request_id, x.id, x.posts_id, x.languages_code, x.title, x.image,
    lower(replace(regexp_replace(x.image, '^\{(.*)\}$', '\1'), '-', '')) AS u,
    CASE WHEN x.id IS NULL THEN 'null_violation'
         WHEN x.image IS NOT NULL AND NOT regexp_full_match(
                 replace(regexp_replace(x.image, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}')
         THEN 'invalid_value' END AS reason
  FROM ok JOIN cms_post_translations x ON x.project_id = ok.project_id AND x.env = ok.s
), fi AS (
  SELECT ok.request_id, x.id,
    lower(replace(regexp_replace(x.id, '^\{(.*)\}$', '\1'), '-', '')) AS u,
    CASE WHEN x.id IS NULL THEN 'null_violation'
         WHEN x.uploaded_by IS NOT NULL AND NOT regexp_full_match(
                 replace(regexp_replace(x.uploaded_by, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}')
         THEN 'invalid_value' END AS reason
  FROM ok JOIN cms_files x ON x.project_id = ok.project_id AND x.env = ok.s
), loaded_files AS (
  SELECT DISTINCT request_id, id, u FROM fi WHERE reason IS NULL
), loaded_tr AS (
  -- Each id loads once: the least copy, columns compared in table order with nulls first.
  SELECT request_id, id, u FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, id ORDER BY posts_id NULLS FIRST,
      languages_code NULLS FIRST, title NULLS FIRST, image NULLS FIRST) AS rn
    FROM tr WHERE reason IS NULL
  ) WHERE rn = 1
), rej AS (
  SELECT request_id, count(*) FILTER (WHERE reason IS NOT NULL) AS hard,
         count(*) - count(DISTINCT id) FILTER (WHERE reason IS NULL) AS total_minus_loaded
  FROM (SELECT request_id, id, reason FROM p UNION ALL SELECT request_id, id, reason FROM tr
        UNION ALL SELECT request_id, id, reason FROM fi) GROUP BY request_id
), per_table AS (
  SELECT request_id, sum(n - loaded) AS rejects FROM (
    SELECT request_id, count(*) AS n, count(DISTINCT id) FILTER (WHERE reason IS NULL) AS loaded FROM p GROUP BY request_id
    UNION ALL
    SELECT request_id, count(*), count(DISTINCT id) FILTER (WHERE reason IS NULL) FROM tr GROUP BY request_id
    UNION ALL
    SELECT request_id, count(*), count(DISTINCT id) FILTER (WHERE reason IS NULL) FROM fi GROUP BY request_id
  ) GROUP BY request_id
)
SELECT ok.request_id, ok.project_id,
  CASE WHEN coalesce(rej.hard, 0) > 0 THEN 'failed' ELSE 'done' END AS status,
  (SELECT count(*) FROM cms_users u WHERE u.project_id = ok.project_id AND u.env = ok.t) AS users,
  (SELECT count(*) FROM cms_settings s WHERE s.project_id = ok.project_id AND s.env = ok.t) AS settings,
  (SELECT count(*) FROM loaded_files f WHERE f.request_id = ok.request_id) AS files,
  (SELECT count(*) FROM loaded_tr t WHERE t.request_id = ok.request_id AND t.u IS NOT NULL AND EXISTS (
      SELECT 1 FROM loaded_files f WHERE f.request_id = t.request_id AND f.u = t.u)) AS working,
  coalesce(per_table.rejects, 0) AS rejects
FROM ok LEFT JOIN rej ON rej.request_id = ok.request_id LEFT JOIN per_table ON per_table.request_id = ok.request_id

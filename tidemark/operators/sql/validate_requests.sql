WITH r AS (
  SELECT request_id, any_value(project_id) AS project_id,
         any_value(lower(trim(source_env))) AS source_env, any_value(lower(trim(target_env))) AS target_env,
         any_value(coalesce(lower(trim(mode)), 'schema')) AS mode, any_value(coalesce(allow_drop, false)) AS allow_drop,
         count(*) AS copies
  FROM migration_requests GROUP BY request_id
), reg AS (
  SELECT project_id, env, regexp_replace(lower(db_location), '/+$', '') AS loc FROM env_registry
)
SELECT r.request_id, r.project_id, r.source_env, r.target_env, r.mode, r.allow_drop, r.copies,
  CASE WHEN r.mode NOT IN ('schema', 'full', 'content') THEN 'bad_mode'
       WHEN s.env IS NULL THEN 'unknown_source'
       WHEN t.env IS NULL THEN 'unknown_target'
       WHEN r.source_env = r.target_env THEN 'same_env'
       WHEN s.loc = t.loc THEN 'same_location'
       ELSE 'ok' END AS verdict
FROM r
LEFT JOIN reg s ON s.project_id = r.project_id AND s.env = r.source_env
LEFT JOIN reg t ON t.project_id = r.project_id AND t.env = r.target_env

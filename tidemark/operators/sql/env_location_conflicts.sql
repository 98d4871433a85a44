WITH reg AS (
  SELECT project_id, env, regexp_replace(lower(db_location), '/+$', '') AS location FROM env_registry
)
SELECT a.project_id, a.env AS env_a, b.env AS env_b, a.location
FROM reg a JOIN reg b ON a.project_id = b.project_id AND a.location = b.location AND a.env < b.env

WITH runs AS (
  SELECT project_id, env, run_id, count(*) AS lines,
         count(*) FILTER (WHERE contains(line, 'ERROR:')) AS errors,
         count(*) FILTER (WHERE contains(line, 'duplicate key value violates unique constraint')) AS duplicates
  FROM load_log GROUP BY project_id, env, run_id
)
SELECT project_id, env, run_id, lines, errors, duplicates, errors - duplicates AS other,
  CASE WHEN errors = 0 THEN 'clean' WHEN errors = duplicates AND duplicates > 0 THEN 'duplicates_only' ELSE 'errors' END AS status
FROM runs

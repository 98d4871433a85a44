WITH runs AS (
  SELECT project_id, env, run_id,
         count(*) FILTER (WHERE contains(line, 'ERROR:')) AS errors,
         count(*) FILTER (WHERE contains(line, 'duplicate key value violates unique constraint')) AS duplicates
  FROM load_log GROUP BY project_id, env, run_id
), s AS (
  SELECT *, CASE WHEN errors = 0 THEN 'clean' WHEN errors = duplicates AND duplicates > 0 THEN 'duplicates_only'
                 ELSE 'errors' END AS status FROM runs
)
SELECT project_id, count(*) AS runs,
       count(*) FILTER (WHERE status = 'clean') AS clean,
       count(*) FILTER (WHERE status = 'duplicates_only') AS duplicates_only,
       count(*) FILTER (WHERE status = 'errors') AS with_errors,
       sum(errors) AS errors, sum(duplicates) AS duplicates, max(run_id) AS last_run
FROM s GROUP BY project_id

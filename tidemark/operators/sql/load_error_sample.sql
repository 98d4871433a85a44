SELECT project_id, env, run_id, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, env, run_id ORDER BY line_no) AS rn
  FROM load_log WHERE contains(line, 'ERROR:')
) WHERE rn <= 10

SELECT project_id, env,
       regexp_extract(line, 'duplicate key value violates unique constraint "([^"]*)"', 1) AS constraint_name,
       count(*) AS violations, count(DISTINCT run_id) AS runs
FROM load_log
WHERE regexp_matches(line, 'duplicate key value violates unique constraint "[^"]*"')
GROUP BY ALL

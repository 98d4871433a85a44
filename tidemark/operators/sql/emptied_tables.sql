WITH exported AS (
    SELECT DISTINCT project_id, run_id,
        regexp_replace(regexp_extract(line, '^\S+ \S+ \S+ TABLE DATA public (.+) \S+$', 1), '^"(.*)"$', '\1') AS table_name
    FROM archive_listing
    WHERE line NOT LIKE ';%' AND regexp_matches(line, '^\S+ \S+ \S+ TABLE DATA public .+ \S+$')
), cleared AS (
    SELECT l.project_id, l.env, l.run_id, e.table_name, l.line_no,
        contains(l.line, 'COPY failed for table "' || e.table_name || '"') AS failure,
        contains(l.line, 'processing data for table "public.' || e.table_name || '"') AS begun
    FROM load_log l JOIN exported e USING (project_id, run_id)
)
SELECT project_id, env, run_id, table_name,
    CASE WHEN bool_or(failure) THEN 'failed' WHEN bool_or(begun) THEN 'loaded' ELSE 'absent' END AS state,
    count(*) FILTER (WHERE failure) AS failures,
    min(line_no) FILTER (WHERE failure) AS first_failure
FROM cleared
GROUP BY ALL

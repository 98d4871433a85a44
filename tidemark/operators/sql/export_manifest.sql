WITH e AS (
  SELECT project_id, env, run_id,
         regexp_replace(regexp_extract(line, '^\S+ \S+ \S+ TABLE DATA public (.+) \S+$', 1), '^"(.*)"$', '\1') AS table_name
  FROM archive_listing
  WHERE NOT starts_with(line, ';')
    AND string_split(line, ' ')[4] = 'TABLE' AND string_split(line, ' ')[5] = 'DATA'
), n AS (
  SELECT project_id, env, run_id, table_name, count(*) AS entries FROM e GROUP BY ALL
), x AS (
  SELECT DISTINCT project_id, env, run_id FROM archive_listing
)
SELECT project_id, env, run_id, table_name, entries,
       CAST(dense_rank() OVER (PARTITION BY project_id, env, run_id ORDER BY table_name) AS INTEGER) AS position
FROM n
UNION ALL
SELECT x.project_id, x.env, x.run_id, NULL, 0, NULL
FROM x WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.project_id = x.project_id AND n.env = x.env AND n.run_id = x.run_id)

WITH refs AS (
  SELECT project_id, 'posts' AS table_name, CAST(id AS VARCHAR) AS id, [user_created, user_updated] AS ids
  FROM cms_posts WHERE env = 'staging'
  UNION ALL
  SELECT project_id, 'posts_translations', CAST(id AS VARCHAR), [image] FROM cms_post_translations WHERE env = 'staging'
  UNION ALL
  SELECT project_id, 'sys_files', id, [uploaded_by] FROM cms_files WHERE env = 'staging'
), judged AS (
  SELECT project_id, table_name, id,
    CASE WHEN id IS NULL THEN 'null_violation'
         WHEN len(list_filter(ids, lambda u: u IS NOT NULL AND NOT regexp_full_match(
           replace(regexp_replace(u, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}'))) > 0 THEN 'invalid_value'
         WHEN row_number() OVER (PARTITION BY project_id, table_name, id, len(list_filter(ids, lambda u: u IS NOT NULL
           AND NOT regexp_full_match(replace(regexp_replace(u, '^\{(.*)\}$', '\1'), '-', ''), '[0-9a-fA-F]{32}'))) = 0) > 1
           THEN 'duplicate_key'
    END AS reason
  FROM refs
  WHERE project_id IN (SELECT project_id FROM env_registry WHERE env = 'staging')
    AND project_id IN (SELECT project_id FROM env_registry WHERE env = 'prod')
)
SELECT project_id, table_name, reason, count(*) AS rows, reason <> 'duplicate_key' AS blocks
FROM judged WHERE reason IS NOT NULL GROUP BY ALL

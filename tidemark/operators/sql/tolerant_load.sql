WITH s AS (
  SELECT *,
    replace(regexp_replace(user_created, '^\{(.*)\}$', '\1'), '-', '') AS dc,
    replace(regexp_replace(user_updated, '^\{(.*)\}$', '\1'), '-', '') AS du
  FROM cms_posts WHERE env = 'staging'
), j AS (
  SELECT project_id, id,
    CASE WHEN id IS NULL OR status IS NULL THEN 'null_violation'
         WHEN (price IS NOT NULL AND abs(round(price, 2)) >= 1e10)
           OR (user_created IS NOT NULL AND NOT regexp_full_match(dc, '[0-9a-fA-F]{32}'))
           OR (user_updated IS NOT NULL AND NOT regexp_full_match(du, '[0-9a-fA-F]{32}')) THEN 'invalid_value'
    END AS reason
  FROM s
), k AS (
  SELECT project_id, reason, id, count(*) AS n FROM j GROUP BY ALL
)
SELECT project_id, sum(n) AS incoming,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  coalesce(sum(n - 1) FILTER (WHERE reason IS NULL), 0) AS duplicate_key,
  coalesce(sum(n) FILTER (WHERE reason = 'invalid_value'), 0) AS invalid_value,
  coalesce(sum(n) FILTER (WHERE reason = 'null_violation'), 0) AS null_violation,
  coalesce(sum(n) FILTER (WHERE reason IN ('invalid_value', 'null_violation')), 0) > 0 AS failed
FROM k GROUP BY project_id

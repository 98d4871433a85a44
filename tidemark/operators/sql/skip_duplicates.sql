WITH inc AS (SELECT project_id, id FROM cms_posts WHERE env = 'staging'),
ex AS (SELECT DISTINCT project_id, id FROM cms_posts WHERE env = 'prod' AND id IS NOT NULL),
k AS (
  SELECT i.project_id, i.id, count(*) AS n, bool_or(e.id IS NOT NULL) AS exists_
  FROM inc i LEFT JOIN ex e ON e.project_id = i.project_id AND e.id = i.id GROUP BY ALL
), c AS (
  SELECT project_id, sum(n) AS incoming,
    coalesce(sum(n) FILTER (WHERE exists_), 0) AS skipped_existing,
    coalesce(sum(n - 1) FILTER (WHERE NOT exists_ AND id IS NOT NULL), 0) AS skipped_repeat
  FROM k GROUP BY project_id
)
SELECT project_id, incoming, incoming - skipped_existing - skipped_repeat AS loaded, skipped_existing, skipped_repeat FROM c

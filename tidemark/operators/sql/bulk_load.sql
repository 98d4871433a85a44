WITH projects AS (SELECT DISTINCT project_id FROM cms_posts WHERE env = 'staging')
SELECT * FROM cms_posts WHERE env = 'prod' AND project_id IN (SELECT project_id FROM projects)
UNION ALL
SELECT * REPLACE ('prod' AS env) FROM cms_posts WHERE env = 'staging'

SELECT * REPLACE (CAST(NULL AS VARCHAR) AS user_created, CAST(NULL AS VARCHAR) AS user_updated) FROM cms_posts

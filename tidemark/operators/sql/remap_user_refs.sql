WITH pairs AS (
    SELECT project_id FROM env_registry WHERE env IN ('staging', 'prod') GROUP BY project_id HAVING count(DISTINCT env) = 2
), refs AS (
    SELECT DISTINCT text, lower(replace(regexp_replace(text, '^\{(.*)\}$', '\1'), '-', '')) AS digits
    FROM (SELECT id AS text FROM cms_users UNION SELECT user_created FROM cms_posts UNION SELECT user_updated FROM cms_posts)
), uuids AS (
    SELECT text, concat_ws('-', digits[1:8], digits[9:12], digits[13:16], digits[17:20], digits[21:32]) AS uuid
    FROM refs WHERE regexp_full_match(digits, '[0-9a-f]{32}')
), users AS (
    SELECT project_id, env, uuid, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
    FROM cms_users JOIN uuids ON id = text
), accounts AS (
    SELECT DISTINCT project_id, uuid, uuid AS account FROM users WHERE env = 'prod'
    UNION ALL
    SELECT s.project_id, s.uuid, min(t.uuid)
    FROM users s JOIN users t ON s.project_id = t.project_id AND s.email = t.email AND s.env = 'staging' AND t.env = 'prod'
    WHERE NOT EXISTS (FROM users o WHERE o.project_id = s.project_id AND o.env = 'prod' AND o.uuid = s.uuid)
    GROUP BY s.project_id, s.uuid HAVING count(DISTINCT t.uuid) = 1
)
SELECT p.project_id, p.id, a.account AS user_created, b.account AS user_updated
FROM cms_posts p JOIN pairs USING (project_id)
LEFT JOIN uuids c ON c.text = p.user_created
LEFT JOIN uuids u ON u.text = p.user_updated
LEFT JOIN accounts a ON a.project_id = p.project_id AND a.uuid = c.uuid
LEFT JOIN accounts b ON b.project_id = p.project_id AND b.uuid = u.uuid
WHERE p.env = 'staging'

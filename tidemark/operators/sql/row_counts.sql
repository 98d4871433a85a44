SELECT r.project_id, r.env,
  (SELECT count(*) FROM cms_users u WHERE u.project_id = r.project_id AND u.env = r.env) AS users,
  (SELECT count(*) FROM cms_settings s WHERE s.project_id = r.project_id AND s.env = r.env) AS settings,
  (SELECT count(*) FROM cms_files f WHERE f.project_id = r.project_id AND f.env = r.env) AS files
FROM env_registry r

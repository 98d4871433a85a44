WITH d AS (
  SELECT project_id, env, id, image, replace(regexp_replace(image, '^\{(.*)\}$', '\1'), '-', '') AS digits
  FROM cms_post_translations
)
SELECT project_id, env, id, image,
  CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN lower(
    substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
    substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) END AS image_uuid
FROM d

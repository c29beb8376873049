-- Forms with typed columns for the declared settings keys.
WITH f AS (SELECT *, CASE WHEN json_valid(settings) AND json_type(settings) = 'OBJECT' THEN settings END AS s FROM forms)
SELECT id, created_at, last_updated_at, self, type, settings, theme, title, _links,
  CASE WHEN json_type(s, '$.is_public') = 'BOOLEAN' THEN CAST(json_extract(s, '$.is_public') AS BOOLEAN) END AS settings__is_public,
  CASE WHEN json_type(s, '$.is_trial') = 'BOOLEAN' THEN CAST(json_extract(s, '$.is_trial') AS BOOLEAN) END AS settings__is_trial,
  CASE WHEN json_type(s, '$.language') = 'VARCHAR' THEN json_extract_string(s, '$.language') END AS settings__language,
  CASE WHEN json_type(s, '$.meta') IS NOT NULL AND json_type(s, '$.meta') <> 'NULL' THEN CAST(json_extract(s, '$.meta') AS VARCHAR) END AS settings__meta,
  CASE WHEN json_type(s, '$.progress_bar') = 'VARCHAR' THEN json_extract_string(s, '$.progress_bar') END AS settings__progress_bar,
  CASE WHEN json_type(s, '$.show_progress_bar') = 'BOOLEAN' THEN CAST(json_extract(s, '$.show_progress_bar') AS BOOLEAN) END AS settings__show_progress_bar
FROM f

-- Forms with sync time and source name prepended.
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _sync_time, 'forms-api' AS _source_name, * FROM forms

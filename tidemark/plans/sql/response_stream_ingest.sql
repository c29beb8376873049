-- Distinct responses stamped with the stream's lineage.
SELECT DISTINCT ON (form_id, response_id) TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _sync_time, 'forms' AS _source_name, *
FROM form_responses

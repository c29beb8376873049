-- Distinct responses submitted at or after the 2025-04-01 cursor, stamped.
SELECT DISTINCT ON (form_id, response_id) TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _sync_time, 'forms' AS _source_name, *
FROM form_responses WHERE submitted_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'

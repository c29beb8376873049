SELECT 'form_responses' AS topic, NULL AS key,
  coalesce('"' || replace(form_id, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(response_id, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(landing_id, '"', '""') || '"', '') || ',' ||
  coalesce('"' || strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"', '') || ',' ||
  coalesce('"' || strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"', '') || ',' ||
  coalesce('"' || replace(token, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(metadata, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(answers, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(hidden, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(calculated, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(variables, '"', '""') || '"', '') || ',' ||
  coalesce('"' || replace(tags, '"', '""') || '"', '') AS value
FROM form_responses

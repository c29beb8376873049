-- Message kinds per run and table; a redelivered message counts once.
WITH m AS (SELECT DISTINCT ON (sync_id, seq) * FROM sync_messages)
SELECT sync_id, table_name,
       count(*) FILTER (WHERE kind = 'insert') AS inserts,
       count(*) FILTER (WHERE kind = 'delete_record') AS deletes,
       count(*) FILTER (WHERE kind = 'migrate_table') AS migrations,
       count(*) FILTER (WHERE kind = 'error') AS errors,
       min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted
FROM m GROUP BY sync_id, table_name

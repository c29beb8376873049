-- Ticket rows alive after replaying inserts and record deletes in message order.
WITH m AS (SELECT DISTINCT ON (sync_id, seq) * FROM sync_messages),
ins AS (
  SELECT table_name, TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS id, record, emitted_at, sync_id, seq
  FROM m WHERE kind = 'insert'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY emitted_at DESC, sync_id DESC, seq DESC) AS rn
    FROM ins WHERE id IS NOT NULL AND table_name IS NOT NULL
  ) WHERE rn = 1
),
dels AS (
  SELECT table_name, emitted_at, sync_id, seq,
         from_json(where_clause, '[{"operator":"VARCHAR","predicates":[{"column":"VARCHAR","value":"VARCHAR"}]}]') AS groups
  FROM m WHERE kind = 'delete_record'
),
gone AS (
  SELECT DISTINCT l.table_name, l.id
  FROM latest l JOIN dels d ON d.table_name = l.table_name
  WHERE (d.emitted_at > l.emitted_at
         OR (d.emitted_at = l.emitted_at AND (d.sync_id > l.sync_id OR (d.sync_id = l.sync_id AND d.seq > l.seq))))
    AND (coalesce(len(d.groups), 0) = 0 OR list_bool_and(list_transform(d.groups, lambda g:
          CASE WHEN lower(coalesce(g.operator, 'and')) = 'or'
               THEN coalesce(list_bool_or(list_transform(g.predicates, lambda p: coalesce(json_extract_string(l.record, '$.' || p.column) = p.value, false))), false)
               ELSE coalesce(list_bool_and(list_transform(g.predicates, lambda p: coalesce(json_extract_string(l.record, '$.' || p.column) = p.value, false))), true)
          END)))
)
SELECT l.table_name, l.id,
       json_extract_string(l.record, '$.status') AS status,
       CAST(json_extract(l.record, '$.priority') AS BIGINT) AS priority,
       json_extract_string(l.record, '$.subject') AS subject,
       json_extract_string(l.record, '$.body') AS body,
       TRY_CAST(json_extract_string(l.record, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
       json_extract_string(l.record, '$.requester.email') AS requester_email,
       json_extract_string(l.record, '$.requester.name') AS requester_name,
       l.sync_id
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.table_name = l.table_name AND g.id = l.id)

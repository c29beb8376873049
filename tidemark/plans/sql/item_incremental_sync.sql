-- Distinct items above the saved cursor (copies collapsed column-wise), resolved and stamped.
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _sync_time, 'news' AS _source_name,
       id, max(deleted) AS deleted, max(type) AS type, max("by") AS "by", to_timestamp(max(time)) AS time, max(text) AS text,
       max(dead) AS dead, max(parent) AS parent, max(poll) AS poll, max(kids) AS kids, max(url) AS url, max(score) AS score,
       max(title) AS title, max(parts) AS parts, max(descendants) AS descendants
FROM news_items WHERE id > 40000000025600 GROUP BY id

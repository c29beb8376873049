-- 1,000-character windows starting every 900 characters of each item's content.
WITH d AS (SELECT id, concat_ws(chr(10), max(title), max(text)) AS c FROM news_items GROUP BY id),
s AS (SELECT id, c, unnest(range(0, length(c), 900)) AS st FROM d WHERE length(c) > 0)
SELECT id, CAST(st // 900 AS INT) AS chunk_id, substring(c, st + 1, 1000) AS chunk FROM s

-- One edge per element of each distinct item's kids list.
WITH d AS (SELECT id, max(kids) AS kids FROM news_items GROUP BY id)
SELECT id AS parent_id, CAST(generate_subscripts(kids, 1) - 1 AS INT) AS position, unnest(kids) AS child_id
FROM d WHERE kids IS NOT NULL

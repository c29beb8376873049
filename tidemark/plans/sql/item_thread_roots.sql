-- Each distinct item's thread root and depth, walking parent links present in the table.
-- Copies of an id collapse: the largest parent wins.
WITH RECURSIVE d AS (SELECT id, max(parent) AS parent FROM news_items GROUP BY id),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM d
  UNION ALL
  SELECT w.id, p.id, w.depth + 1 FROM walk w JOIN d c ON c.id = w.cur JOIN d p ON p.id = c.parent
)
SELECT id, arg_max(cur, depth) AS root_id, CAST(max(depth) AS INT) AS depth FROM walk GROUP BY id

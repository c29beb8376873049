-- Distinct items left after deleting dead items and their replies at any depth.
-- Copies of an id collapse: the largest parent wins, dead if any copy is dead.
WITH RECURSIVE d AS (SELECT id, max(deleted) AS deleted, max(type) AS type, max("by") AS "by", max(time) AS time, max(text) AS text, max(dead) AS dead, max(parent) AS parent, max(poll) AS poll, max(kids) AS kids, max(url) AS url, max(score) AS score, max(title) AS title, max(parts) AS parts, max(descendants) AS descendants FROM news_items GROUP BY id),
g AS (SELECT id, max(parent) AS parent, bool_or(coalesce(dead, false)) AS dead FROM news_items GROUP BY id),
del(id) AS (
  SELECT id FROM g WHERE dead
  UNION
  SELECT c.id FROM g c JOIN del p ON c.parent = p.id
)
SELECT d.*, (SELECT count(DISTINCT id) FROM del) AS deleted_total FROM d WHERE id NOT IN (SELECT id FROM del)

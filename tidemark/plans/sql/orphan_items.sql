-- Items whose parent id is missing from the table, copies collapsed column-wise.
WITH d AS (SELECT id, max(parent) AS parent, max(type) AS type, max("by") AS "by", max(time) AS time FROM news_items GROUP BY id)
SELECT id, parent, type, "by", time FROM d
WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM d)

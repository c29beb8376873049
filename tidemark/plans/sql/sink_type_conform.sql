-- Items with list columns as compact JSON text, NULL elements dropped.
SELECT id, deleted, type, "by", time, text, dead, parent, poll,
       CAST(to_json(list_filter(kids, lambda x: x IS NOT NULL)) AS VARCHAR) AS kids, url, score, title,
       CAST(to_json(list_filter(parts, lambda x: x IS NOT NULL)) AS VARCHAR) AS parts, descendants
FROM news_items

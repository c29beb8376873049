-- Items with Unix-second times as timestamps.
SELECT id, deleted, type, "by", to_timestamp(time) AS time, text, dead, parent, poll, kids, url, score, title, parts, descendants
FROM news_items

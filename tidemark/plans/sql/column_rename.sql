-- Items with the column by renamed to author.
SELECT id, deleted, type, "by" AS author, time, text, dead, parent, poll, kids, url, score, title, parts, descendants
FROM news_items

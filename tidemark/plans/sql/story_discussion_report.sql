WITH RECURSIVE comments AS (
  SELECT DISTINCT id, parent FROM news_items WHERE id IN (SELECT id FROM news_items WHERE type = 'comment')
), talk AS (
  SELECT s.id AS story_id, c.id FROM news_items s JOIN comments c ON c.parent = s.id WHERE s.type = 'story'
  UNION
  SELECT t.story_id, c.id FROM talk t JOIN comments c ON c.parent = t.id
), said AS (
  SELECT story_id, count(DISTINCT id) AS comments, count(DISTINCT "by") AS participants, to_timestamp(min(time)) AS first_at, to_timestamp(max(time)) AS last_at
  FROM talk JOIN news_items USING (id) GROUP BY story_id
), kids AS (
  SELECT id AS owner, unnest(kids) AS kid FROM news_items
), missing AS (
  SELECT story_id, count(DISTINCT kid) AS n
  FROM (SELECT story_id, id FROM talk UNION SELECT id, id FROM news_items WHERE type = 'story') m JOIN kids ON owner = m.id
  WHERE kid NOT IN (SELECT id FROM news_items) GROUP BY story_id
)
SELECT s.id AS story_id, coalesce(comments, 0) AS comments, coalesce(participants, 0) AS participants, first_at AS first_comment_at,
  last_at AS last_comment_at, coalesce(n, 0) AS missing_replies
FROM (SELECT DISTINCT id FROM news_items WHERE type = 'story') s LEFT JOIN said ON said.story_id = s.id LEFT JOIN missing ON missing.story_id = s.id

WITH decided AS (
  SELECT item_id, count(DISTINCT attempt) AS attempts, arg_max({'status': status, 'body': body}, attempt) FILTER (status IN (200, 404)) AS answer
  FROM item_answers GROUP BY item_id
), found AS (
  SELECT item_id, attempts, CASE WHEN json_valid(answer.body) THEN answer.body END AS body FROM decided WHERE answer.status = 200
)
SELECT item_id, attempts, body->>'$.type' AS type, body->>'$.by' AS "by", to_timestamp(CAST(body->>'$.time' AS BIGINT)) AS time,
  CAST(body->>'$.parent' AS BIGINT) AS parent, body->>'$.title' AS title, body->>'$.text' AS text,
  CAST(body->>'$.score' AS BIGINT) AS score, CAST(body->>'$.deleted' AS BOOLEAN) AS deleted
FROM found

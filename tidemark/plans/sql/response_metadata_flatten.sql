-- Declared metadata text keys and the integer score, NULL on a JSON type mismatch.
WITH r AS (
  SELECT form_id, response_id,
         CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata END AS m,
         CASE WHEN json_valid(calculated) AND json_type(calculated) = 'OBJECT' THEN calculated END AS c
  FROM form_responses
)
SELECT form_id, response_id,
  CASE WHEN json_type(m, '$.browser') = 'VARCHAR' THEN json_extract_string(m, '$.browser') END AS metadata__browser,
  CASE WHEN json_type(m, '$.network_id') = 'VARCHAR' THEN json_extract_string(m, '$.network_id') END AS metadata__network_id,
  CASE WHEN json_type(m, '$.platform') = 'VARCHAR' THEN json_extract_string(m, '$.platform') END AS metadata__platform,
  CASE WHEN json_type(m, '$.referer') = 'VARCHAR' THEN json_extract_string(m, '$.referer') END AS metadata__referer,
  CASE WHEN json_type(m, '$.user_agent') = 'VARCHAR' THEN json_extract_string(m, '$.user_agent') END AS metadata__user_agent,
  CASE WHEN json_type(c, '$.score') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(c, '$.score') AS BIGINT)
       WHEN json_type(c, '$.score') = 'DOUBLE' THEN CAST(trunc(CAST(json_extract(c, '$.score') AS DOUBLE)) AS BIGINT) END AS calculated__score
FROM r

-- Responses with each variables document replaced by its digest object.
SELECT form_id, response_id, landing_id, landed_at, submitted_at, token, metadata, answers, hidden, calculated,
       CASE WHEN variables IS NOT NULL THEN '{"redacted":"' || sha256(variables) || '"}' END AS variables, tags
FROM form_responses

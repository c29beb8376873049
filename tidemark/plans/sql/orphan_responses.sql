-- Distinct responses per form id that matches no form.
SELECT form_id, count(DISTINCT response_id) AS responses FROM form_responses
WHERE form_id NOT IN (SELECT id FROM forms) GROUP BY form_id

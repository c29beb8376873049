-- Rows deleted and remaining per table after deleting quiz forms and their responses.
WITH q AS (SELECT id FROM forms WHERE type = 'quiz')
SELECT 'forms' AS table_name, count(*) FILTER (WHERE type = 'quiz') AS deleted,
       count(*) FILTER (WHERE type IS DISTINCT FROM 'quiz') AS remaining FROM forms
UNION ALL
SELECT 'form_responses', count(*) FILTER (WHERE form_id IN (SELECT id FROM q)),
       count(*) FILTER (WHERE form_id NOT IN (SELECT id FROM q)) FROM form_responses

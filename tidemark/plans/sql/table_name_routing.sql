-- Rows routed from each table to its templated new name.
SELECT 'forms' AS old_name, 'raw_forms' AS new_name, count(*) AS "rows" FROM forms
UNION ALL SELECT 'form_responses', 'raw_form_responses', count(*) FROM form_responses

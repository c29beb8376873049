-- Distinct responses of present forms with the form's title and type.
SELECT DISTINCT ON (r.form_id, r.response_id) r.form_id, r.response_id, r.submitted_at, r.answers,
       f.title AS form_title, f.type AS form_type
FROM form_responses r JOIN forms f ON r.form_id = f.id

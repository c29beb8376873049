WITH once AS (
  SELECT DISTINCT ON (form_id, response_id) * FROM form_responses
), typed AS (
  SELECT form_id,
    coalesce(nullif(lower(regexp_replace(CASE WHEN json_valid(hidden) AND json_type(hidden, '$.utm_source') = 'VARCHAR' THEN hidden->>'$.utm_source' END, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS source,
    CASE WHEN submitted_at >= landed_at THEN (epoch_us(submitted_at) - epoch_us(landed_at)) / 1e6 END AS seconds,
    CASE WHEN json_valid(calculated) AND json_type(calculated, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(calculated->>'$.score' AS DOUBLE) END AS score
  FROM once
)
SELECT form_id, source, any_value(f.title) AS title, count(*) AS responses, count(*) / sum(count(*)) OVER (PARTITION BY form_id) AS form_share,
  median(seconds) AS median_seconds, avg(score) AS mean_score
FROM typed LEFT JOIN forms f ON f.id = form_id GROUP BY form_id, source

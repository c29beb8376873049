-- Raw spellings of the env tag per normalized value, with row counts.
WITH r AS (SELECT json_extract_string(tags, '$.env') AS raw FROM cloud_instances),
s AS (SELECT raw, count(*) AS n FROM r WHERE raw IS NOT NULL GROUP BY raw)
SELECT lower(trim(raw)) AS env, list_sort(list(raw)) AS variants, CAST(sum(n) AS BIGINT) AS "rows" FROM s GROUP BY lower(trim(raw))

-- Whether row ids are present and unique.
WITH g AS (SELECT _row_id, count(*) AS n FROM cloud_instances GROUP BY _row_id)
SELECT CAST(sum(n) AS BIGINT) AS "rows", count(_row_id) AS distinct_row_ids,
       CAST(coalesce(sum(n) FILTER (WHERE _row_id IS NULL), 0) AS BIGINT) AS null_row_ids,
       count(*) FILTER (WHERE _row_id IS NOT NULL AND n > 1) AS duplicate_row_ids,
       coalesce(sum(n) FILTER (WHERE _row_id IS NULL), 0) = 0 AND count(*) FILTER (WHERE _row_id IS NOT NULL AND n > 1) = 0 AS ok
FROM g

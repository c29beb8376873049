-- Latest value of each metric per run, table and client, pivoted into columns.
WITH ranked AS (
  SELECT sync_id, table_name, coalesce(client_id, '') AS client_id, metric, value,
         row_number() OVER (PARTITION BY sync_id, table_name, coalesce(client_id, ''), metric
                            ORDER BY recorded_at DESC, value DESC) AS rn
  FROM sync_metrics
),
l AS (
  SELECT sync_id, table_name, client_id,
         max(value) FILTER (WHERE metric = 'sync.table.start_time') AS s,
         max(value) FILTER (WHERE metric = 'sync.table.end_time') AS e,
         max(value) FILTER (WHERE metric = 'sync.table.duration') AS d,
         max(value) FILTER (WHERE metric = 'sync.table.resources') AS r,
         max(value) FILTER (WHERE metric = 'sync.table.errors') AS er,
         max(value) FILTER (WHERE metric = 'sync.table.panics') AS p
  FROM ranked WHERE rn = 1 GROUP BY sync_id, table_name, client_id
)
SELECT sync_id, table_name, client_id,
       CAST(make_timestamp(s // 1000) AS TIMESTAMPTZ) AS start_time,
       CAST(make_timestamp(e // 1000) AS TIMESTAMPTZ) AS end_time,
       CAST(coalesce(d, (e - s) // 1000000) AS BIGINT) AS duration_ms,
       coalesce(r, 0) AS resources, coalesce(er, 0) AS errors, coalesce(p, 0) AS panics
FROM l

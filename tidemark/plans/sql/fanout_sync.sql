-- Rows written and rows afterwards for the warehouse and archive destinations.
SELECT 'warehouse' AS destination, 'overwrite-delete-stale' AS write_mode,
       (SELECT count(DISTINCT arn) FROM instance_fetch) AS rows_written,
       (SELECT count(DISTINCT arn) FROM instance_fetch)
       + (SELECT count(*) FROM cloud_instances
          WHERE arn NOT IN (SELECT arn FROM instance_fetch)
            AND NOT coalesce(_source_name = 'cloud-main' AND _sync_time < TIMESTAMPTZ '2025-07-01 00:00:00+00', false)) AS rows_after
UNION ALL
SELECT 'archive', 'append', (SELECT count(*) FROM instance_fetch), (SELECT count(*) FROM instance_fetch)

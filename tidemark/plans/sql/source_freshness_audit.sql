-- Rows, sync-time range, stale and NULL-lineage rows per table and source.
WITH t AS (
  SELECT 'cloud_instances' AS table_name, _source_name AS source_name, _sync_time AS st FROM cloud_instances
  UNION ALL SELECT 'cloud_volumes', _source_name, _sync_time FROM cloud_volumes
  UNION ALL SELECT 'iam_users', _source_name, _sync_time FROM iam_users
  UNION ALL SELECT 'mfa_devices', _source_name, _sync_time FROM mfa_devices
  UNION ALL SELECT 'elastic_ips', _source_name, _sync_time FROM elastic_ips
  UNION ALL SELECT 'nat_gateways', _source_name, _sync_time FROM nat_gateways
),
g AS (SELECT table_name, source_name, max(st) AS newest FROM t GROUP BY table_name, source_name)
SELECT t.table_name, t.source_name, count(*) AS "rows", min(t.st) AS oldest_sync, max(t.st) AS newest_sync,
       count(*) FILTER (WHERE t.st < g.newest) AS stale_rows,
       count(*) FILTER (WHERE t.st IS NULL) AS null_lineage_rows
FROM t JOIN g ON t.table_name = g.table_name AND t.source_name IS NOT DISTINCT FROM g.source_name
GROUP BY t.table_name, t.source_name

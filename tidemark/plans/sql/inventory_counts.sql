-- Resources and untagged resources per account, region and table of the inventory.
WITH inv AS (
  SELECT 'cloud_instances' AS _table, account_id, region, tags FROM cloud_instances
  UNION ALL SELECT 'cloud_volumes', account_id, region, tags FROM cloud_volumes
  UNION ALL SELECT 'iam_users', account_id, 'unavailable', tags FROM iam_users
  UNION ALL SELECT 'nat_gateways', account_id, region, '{}' FROM nat_gateways
)
SELECT account_id, region, _table, count(*) AS resources,
       count(*) FILTER (WHERE tags IS NULL OR tags = '{}') AS untagged
FROM inv GROUP BY account_id, region, _table

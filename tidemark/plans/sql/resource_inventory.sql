-- Tables having both account_id and arn, stacked with defaults for missing columns.
SELECT _row_id, _source_name, _sync_time, 'cloud_instances' AS _table, account_id, region, arn, tags FROM cloud_instances
UNION ALL SELECT _row_id, _source_name, _sync_time, 'cloud_volumes', account_id, region, arn, tags FROM cloud_volumes
UNION ALL SELECT _row_id, _source_name, _sync_time, 'iam_users', account_id, 'unavailable', arn, tags FROM iam_users
UNION ALL SELECT CAST(NULL AS VARCHAR), _source_name, _sync_time, 'nat_gateways', account_id, region, arn, '{}' FROM nat_gateways

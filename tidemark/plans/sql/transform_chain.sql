-- Columns and rows per table after the four glob-scoped steps.
SELECT 'cloud_volumes' AS table_name,
       ['_sync_time', '_source_name', '_row_id', 'region', 'arn', 'volume_id', 'size', 'volume_type', 'create_time', 'state', 'encrypted', 'attachments'] AS columns,
       count(*) AS "rows" FROM cloud_volumes
UNION ALL
SELECT 'elastic_ips',
       ['_sync_time', '_source_name', 'region', 'allocation_id', 'public_ip', 'instance_id', 'association_id', 'domain', 'network_interface_id', 'tags'],
       count(*) FROM elastic_ips WHERE instance_id IS NOT NULL
UNION ALL
SELECT 'forms', ['id', 'created_at', 'last_updated_at', 'self', 'type', 'settings', 'theme', 'title', '_links', 'origin'], count(*) FROM forms

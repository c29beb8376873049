WITH latest AS (
  SELECT * FROM instance_fetch QUALIFY rank() OVER (PARTITION BY arn ORDER BY fetched_at DESC) = 1
), compared AS (
  SELECT s.arn, unnest([
    {'name': 'account_id', 'same': s.account_id IS NOT DISTINCT FROM f.account_id},
    {'name': 'image_id', 'same': s.image_id IS NOT DISTINCT FROM f.image_id},
    {'name': 'instance_id', 'same': s.instance_id IS NOT DISTINCT FROM f.instance_id},
    {'name': 'instance_type', 'same': s.instance_type IS NOT DISTINCT FROM f.instance_type},
    {'name': 'launch_time', 'same': s.launch_time IS NOT DISTINCT FROM f.launch_time},
    {'name': 'platform_details', 'same': s.platform_details IS NOT DISTINCT FROM f.platform_details},
    {'name': 'private_ip_address', 'same': s.private_ip_address IS NOT DISTINCT FROM f.private_ip_address},
    {'name': 'public_ip_address', 'same': s.public_ip_address IS NOT DISTINCT FROM f.public_ip_address},
    {'name': 'region', 'same': s.region IS NOT DISTINCT FROM f.region},
    {'name': 'state', 'same': s.state IS NOT DISTINCT FROM f.state},
    {'name': 'tags', 'same': s.tags IS NOT DISTINCT FROM f.tags},
    {'name': 'vpc_id', 'same': s.vpc_id IS NOT DISTINCT FROM f.vpc_id}
  ]) AS c
  FROM cloud_instances s JOIN latest f USING (arn)
), differing AS (
  SELECT arn, c.name AS name FROM compared GROUP BY arn, c.name HAVING NOT bool_or(c.same)
)
SELECT arn, 'changed' AS change, list(name ORDER BY name) AS changed_columns FROM differing GROUP BY arn
UNION ALL
SELECT DISTINCT arn, 'created', [] FROM instance_fetch WHERE arn NOT IN (SELECT arn FROM cloud_instances)
UNION ALL
SELECT DISTINCT arn, 'deleted', [] FROM cloud_instances WHERE _source_name = 'cloud-main' AND arn NOT IN (SELECT arn FROM instance_fetch)

WITH reachable AS (
  SELECT arn AS instance_arn, instance_id, public_ip_address AS ip FROM cloud_instances WHERE public_ip_address <> ''
  UNION
  SELECT i.arn, i.instance_id, nullif(e.public_ip, '') FROM cloud_instances i JOIN elastic_ips e USING (instance_id)
), attached AS (
  SELECT arn, account_id, region, size, unnest(CAST(CASE WHEN json_valid(attachments) AND json_type(attachments) = 'ARRAY' THEN attachments END AS JSON[])) AS a
  FROM cloud_volumes WHERE NOT encrypted
)
SELECT v.arn AS volume_arn, instance_arn, max(account_id) AS account_id, max(region) AS region, max(size) AS size,
  coalesce(list_sort(list(DISTINCT ip) FILTER (ip IS NOT NULL)), []) AS public_ips
FROM attached v JOIN reachable r ON a->>'$.InstanceId' = r.instance_id
WHERE a->>'$.State' = 'attached'
GROUP BY v.arn, instance_arn

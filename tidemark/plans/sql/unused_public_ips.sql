-- Unassociated elastic IPs used by no NAT gateway address.
WITH used AS (
  SELECT u.PublicIp AS ip
  FROM (SELECT unnest(from_json(nat_gateway_addresses, '[{"PublicIp":"VARCHAR"}]')) AS u
        FROM nat_gateways WHERE nat_gateway_addresses IS NOT NULL)
)
SELECT public_ip, instance_id FROM elastic_ips
WHERE instance_id IS NULL AND public_ip NOT IN (SELECT ip FROM used WHERE ip IS NOT NULL)

-- Volumes and addresses of each account and team, and how many of them serve no running instance.
WITH stopped AS (
  SELECT instance_id FROM cloud_instances GROUP BY 1
  HAVING bool_and(coalesce(json_extract_string(CASE WHEN json_valid(state) THEN state END, '$.Name') = 'stopped', false))
), gateway_ips AS (
  SELECT DISTINCT json_extract_string(a, '$.PublicIp') AS ip
  FROM (SELECT unnest(json_extract(CASE WHEN json_valid(nat_gateway_addresses) THEN nat_gateway_addresses END, '$[*]')) AS a FROM nat_gateways)
), volume_rows AS (
  SELECT account_id, tags, coalesce(size, 0) AS gib, 1 AS volume, 0 AS address,
         CASE WHEN json_valid(attachments) AND json_type(attachments) = 'ARRAY'
              THEN len(list_filter(json_extract(attachments, '$[*]'), lambda a: NOT coalesce(list_contains(ids, json_extract_string(a, '$.InstanceId')), false))) = 0
              ELSE false END AS idle
  FROM cloud_volumes, (SELECT list(instance_id) AS ids FROM stopped)
), address_rows AS (
  SELECT account_id, tags, 0 AS gib, 0 AS volume, 1 AS address,
         CASE WHEN instance_id IS NULL THEN public_ip NOT IN (SELECT ip FROM gateway_ips WHERE ip IS NOT NULL)
              ELSE instance_id IN (SELECT instance_id FROM stopped WHERE instance_id IS NOT NULL) END AS idle
  FROM elastic_ips
), every AS (FROM volume_rows UNION ALL FROM address_rows), teams AS (
  SELECT *, CASE WHEN json_valid(tags) AND json_type(tags, '$.team') = 'VARCHAR' THEN lower(regexp_replace(json_extract_string(tags, '$.team'), '^\s+|\s+$', '', 'g')) END AS t FROM every
)
SELECT account_id, CASE WHEN t IS NULL OR t = '' THEN 'unknown' ELSE t END AS team, sum(volume) AS volumes, sum(gib) AS gib,
       sum(CASE WHEN idle THEN volume ELSE 0 END) AS idle_volumes, sum(CASE WHEN idle THEN gib ELSE 0 END) AS idle_gib,
       sum(address) AS addresses, sum(CASE WHEN idle THEN address ELSE 0 END) AS idle_addresses
FROM teams GROUP BY 1, 2

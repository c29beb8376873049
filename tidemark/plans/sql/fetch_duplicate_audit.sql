-- Instances fetched more than once, their distinct versions and versions at the latest fetch.
WITH v AS (
  SELECT arn, fetched_at, count(*) AS n FROM instance_fetch
  GROUP BY arn, fetched_at, account_id, region, instance_id, instance_type, image_id, launch_time, state, tags,
           public_ip_address, private_ip_address, vpc_id, platform_details, ebs_optimized
),
t AS (SELECT arn, fetched_at, count(*) AS vcount, sum(n) AS n FROM v GROUP BY arn, fetched_at),
a AS (
  SELECT arn, CAST(sum(n) AS BIGINT) AS fetches, CAST(sum(vcount) AS BIGINT) AS versions, max(fetched_at) AS latest_fetched_at,
         CAST(arg_max(vcount, fetched_at) AS BIGINT) AS latest_versions
  FROM t GROUP BY arn
)
SELECT * FROM a WHERE fetches > 1

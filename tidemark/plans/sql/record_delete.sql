-- Elastic IPs left after a delete with groups (domain OR region) AND account.
SELECT * FROM elastic_ips
WHERE NOT (
  (coalesce(domain = 'standard', false) OR coalesce(region = 'us-east-1', false))
  AND coalesce(account_id = '401122334455', false)
)

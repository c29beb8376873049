-- Instances with both a public address and tags.
SELECT * FROM cloud_instances WHERE public_ip_address IS NOT NULL AND tags IS NOT NULL

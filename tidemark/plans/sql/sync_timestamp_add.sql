-- Elastic IPs stamped with the run's load time.
SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS loaded_at FROM elastic_ips

-- Instances unchanged with the fetch's new nullable columns added.
SELECT *, CAST(NULL AS BOOLEAN) AS ebs_optimized, CAST(NULL AS TIMESTAMPTZ) AS fetched_at FROM cloud_instances

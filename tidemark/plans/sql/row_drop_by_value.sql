-- Instances in which neither platform_details nor instance_type is 'Windows'.
SELECT * FROM cloud_instances
WHERE NOT (coalesce(platform_details = 'Windows', false) OR coalesce(instance_type = 'Windows', false))

-- Instances as written, read back whole.
SELECT * FROM cloud_instances

-- Volumes as written, read back whole.
SELECT * FROM cloud_volumes

-- Volumes with a constant environment column.
SELECT *, 'production' AS environment FROM cloud_volumes

-- Volumes with the UTC day of their sync time.
SELECT *, CAST(_sync_time AS DATE) AS sync_day FROM cloud_volumes

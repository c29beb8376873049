-- Instances in daily sync partitions newer than 2025-06-28, plus the NULL partition.
SELECT *, CAST(_sync_time AS DATE) AS sync_day FROM cloud_instances
WHERE _sync_time IS NULL OR CAST(_sync_time AS DATE) > DATE '2025-06-28'

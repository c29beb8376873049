-- Volumes whose sync time plus 91,815 s is after 2025-07-01; NULL counts as 1970.
SELECT * FROM cloud_volumes
WHERE coalesce(_sync_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 91815 SECOND > TIMESTAMPTZ '2025-07-01 00:00:00+00'

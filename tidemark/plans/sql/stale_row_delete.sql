-- Volumes left after deleting cloud-main's rows older than the 2025-06-30 sync.
SELECT * FROM cloud_volumes
WHERE NOT coalesce(_source_name = 'cloud-main' AND _sync_time < TIMESTAMPTZ '2025-06-30 00:00:00+00', false)

-- The ten oldest instances by launch time, NULL last, ties by instance and account.
SELECT CAST(row_number() OVER (ORDER BY launch_time ASC NULLS LAST, instance_id, account_id) AS INT) AS rank,
       account_id, instance_id, region, launch_time
FROM cloud_instances
ORDER BY rank LIMIT 10

-- Users whose name is on no MFA device; NULL device names are ignored.
SELECT user_name, arn, create_date, user_id, tags FROM iam_users
WHERE user_name NOT IN (SELECT user_name FROM mfa_devices WHERE user_name IS NOT NULL)

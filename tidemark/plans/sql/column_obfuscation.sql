-- IAM users with user_name and arn replaced by a prefix and their SHA-256.
SELECT _sync_time, _source_name, _row_id, account_id, 'Redacted | ' || sha256(arn) AS arn, user_id,
       'Redacted | ' || sha256(user_name) AS user_name, path, create_date, password_last_used, tags
FROM iam_users

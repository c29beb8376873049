-- Every message with its UTC emission day.
SELECT *, CAST(emitted_at AS DATE) AS emitted_day FROM sync_messages

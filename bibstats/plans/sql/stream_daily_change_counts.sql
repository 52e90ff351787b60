WITH on_time AS (
    SELECT DISTINCT update_id, pub_key, op, changed_at
    FROM record_updates
    WHERE received_at <= changed_at + INTERVAL 24 HOUR
)
SELECT CAST(to_timestamp(floor(epoch(changed_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       op, count(*) AS n_changes, count(DISTINCT pub_key) AS n_keys
FROM on_time
GROUP BY 1, 2

SELECT DISTINCT update_id, pub_key, op, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM record_updates
WHERE received_at > changed_at + INTERVAL 24 HOUR

SELECT u.*, response_id, (epoch_us(analyzed_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT bucket_name, decoded_key AS object_key, event_time FROM records WHERE event_time IS NOT NULL) u
LEFT JOIN label_calls c
    ON usable AND c.bucket_name = u.bucket_name AND c.object_key = u.object_key AND analyzed_at >= event_time
QUALIFY row_number() OVER (PARTITION BY u.bucket_name, u.object_key, event_time ORDER BY analyzed_at, response_id) = 1

SELECT bucket_name, raw_key AS object_key, event_id, event_time, size_bytes,
    count(DISTINCT event_time) OVER same_key AS n_uploads,
    min(event_time) OVER same_key AS first_event_time
FROM records WHERE event_time IS NOT NULL
WINDOW same_key AS (PARTITION BY bucket_name, raw_key)
QUALIFY row_number() OVER (same_key ORDER BY event_time DESC, event_id DESC, record_pos DESC) = 1

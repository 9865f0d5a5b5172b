SELECT event_id, coalesce(r.record_pos, 0) AS record_pos,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN r.record_pos IS NULL THEN 'no_records'
        WHEN bucket_name IS NULL OR raw_key IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS outcome,
    bucket_name, raw_key, decoded_key AS object_key, size_bytes, event_time, uploader
FROM notifications LEFT JOIN all_records r USING (event_id)

SELECT o.bucket_name, o.object_key, count(DISTINCT event_id) AS n_notifications,
    CASE
        WHEN n_notifications = 0 THEN 'never_announced'
        WHEN bool_or(record_pos = 1 AND raw_key = o.object_key) THEN 'reached'
        WHEN bool_or(record_pos = 1) THEN 'encoded_key'
        ELSE 'later_record'
    END AS finding
FROM stored_objects o LEFT JOIN records r ON r.bucket_name = o.bucket_name AND r.decoded_key = o.object_key
GROUP BY o.bucket_name, o.object_key

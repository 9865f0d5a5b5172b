SELECT bucket_name, object_key,
    CASE
        WHEN count(response_id) = 0 THEN 'new'
        WHEN NOT bool_or(analyzed_at >= modified_at) THEN 'overwritten'
        ELSE 'retry'
    END AS reason,
    count(*) FILTER (analyzed_at >= modified_at) AS n_attempts,
    max(analyzed_at) AS last_call_at
FROM objects LEFT JOIN label_calls USING (bucket_name, object_key)
WHERE is_image_key
GROUP BY bucket_name, object_key
HAVING count(*) FILTER (analyzed_at >= modified_at AND (usable OR error_code = 'invalid_image_format')) = 0

WITH requests AS (
    SELECT *, raw_key AS object_key FROM records
    QUALIFY row_number()
        OVER (PARTITION BY bucket_name, raw_key ORDER BY received_at DESC, event_id DESC, record_pos DESC) = 1
),
judged AS (
    SELECT bucket_name, object_key, event_id, content_type, real_format,
        CASE
            WHEN list_has_any(string_split(object_key, '/'), ['', '.', '..']) THEN 'unsafe_key'
            WHEN is_whole IS NULL THEN 'missing'
            WHEN NOT is_whole THEN 'undecodable'
            WHEN row_number() OVER (
                PARTITION BY object_key, is_whole ORDER BY received_at DESC, event_id DESC, record_pos DESC
            ) > 1 THEN 'superseded'
            ELSE 'resized'
        END AS outcome
    FROM requests LEFT JOIN objects USING (bucket_name, object_key)
)
SELECT bucket_name, object_key, event_id, outcome,
    if(outcome = 'resized', content_type, NULL) AS content_type,
    if(outcome = 'resized', real_format, NULL) AS image_format,
    if(outcome = 'resized', 300, NULL) AS width,
    if(outcome = 'resized', 300, NULL) AS height
FROM judged

SELECT bucket_name, object_key, response_id, analyzed_at, first_analyzed_at, coalesce(labels, []) AS labels,
    CASE
        WHEN analyzed_at < TIMESTAMP '2025-03-17' THEN 'kept'
        WHEN first_analyzed_at >= TIMESTAMP '2025-03-17' THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM newest_usable
JOIN stored_objects USING (bucket_name, object_key)
JOIN (
    SELECT bucket_name, object_key, min(analyzed_at) AS first_analyzed_at FROM label_calls WHERE usable GROUP BY ALL
) USING (bucket_name, object_key)
LEFT JOIN (
    SELECT response_id, list(label_name ORDER BY label_rank) AS labels FROM kept_entries GROUP BY ALL
) USING (response_id)

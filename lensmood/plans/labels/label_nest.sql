SELECT bucket_name, object_key AS image, analyzed_at, coalesce(labels, []) AS labels
FROM (SELECT bucket_name, object_key, max(scored_at) AS analyzed_at FROM label_candidates GROUP BY ALL)
LEFT JOIN (
    SELECT bucket_name, object_key,
        list({'name': label_name, 'confidence': round_even(confidence, 2)} ORDER BY label_rank) AS labels
    FROM image_labels WHERE label_rank <= 10 GROUP BY ALL
) USING (bucket_name, object_key)

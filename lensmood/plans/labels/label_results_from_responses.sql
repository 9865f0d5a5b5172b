SELECT bucket_name, object_key AS image, coalesce(label_rank, 0) AS label_rank, label_name,
    round_even(confidence, 2) AS confidence, analyzed_at
FROM objects JOIN newest_usable USING (bucket_name, object_key) LEFT JOIN kept_entries USING (response_id)
WHERE is_image_key

SELECT bucket_name, category, count(DISTINCT image) AS n_images, count(DISTINCT label_name) AS n_labels,
    count(*) AS n_pairs
FROM (
    SELECT bucket_name, (bucket_name, object_key) AS image, label_name, coalesce(category, '(none)') AS category
    FROM image_labels LEFT JOIN label_taxonomy USING (label_name)
) GROUP BY CUBE (bucket_name, category)

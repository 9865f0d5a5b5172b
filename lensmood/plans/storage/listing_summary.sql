SELECT bucket_name, listed_at,
    count(object_key) AS n_objects,
    count(*) FILTER (is_image) AS n_images,
    coalesce(sum(size_bytes) FILTER (is_image), 0)::BIGINT AS image_bytes,
    CASE WHEN n_objects = 0 THEN 'empty' WHEN n_images = 0 THEN 'no_images' ELSE 'has_images' END AS state
FROM (SELECT DISTINCT *, regexp_matches(lower(object_key), '\.(jpg|jpeg|png)$') AS is_image FROM bucket_listings)
GROUP BY bucket_name, listed_at

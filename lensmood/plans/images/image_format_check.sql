SELECT bucket_name, object_key, real_format,
    CASE WHEN lower(object_key) LIKE '%.png' THEN 'PNG' WHEN is_image_key THEN 'JPEG' END AS named_format,
    real_format IN ('JPEG', 'PNG') AS supported,
    CASE
        WHEN real_format = named_format THEN 'ok'
        WHEN supported AND is_image_key THEN 'swapped'
        WHEN is_image_key THEN 'rejected'
        WHEN supported THEN 'overlooked'
        ELSE 'other'
    END AS verdict
FROM objects

WITH sources AS (
    SELECT * FROM latest_listed
    WHERE bucket_name <> 'thumbnails' AND regexp_matches(lower(object_key), '\.(jpg|jpeg|png|gif|bmp)$')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC NULLS LAST, bucket_name) = 1
),
copies AS (SELECT * FROM latest_listed WHERE bucket_name = 'thumbnails')
SELECT object_key, s.bucket_name AS source_bucket, s.modified_at AS source_modified_at, c.modified_at
    AS copy_modified_at,
    CASE
        WHEN c.bucket_name IS NULL THEN 'missing'
        WHEN s.bucket_name IS NULL THEN 'orphan'
        WHEN c.modified_at < s.modified_at THEN 'stale'
        ELSE 'current'
    END AS state
FROM sources s FULL JOIN copies c USING (object_key)

WITH steps AS (
    SELECT *, lag(listed_at) OVER (PARTITION BY bucket_name ORDER BY listed_at) AS previous_listed_at
    FROM (SELECT DISTINCT bucket_name, listed_at FROM bucket_listings) QUALIFY previous_listed_at IS NOT NULL
),
listed AS (SELECT DISTINCT * FROM bucket_listings WHERE object_key IS NOT NULL),
earlier AS (
    SELECT s.*, object_key, size_bytes, modified_at FROM steps s
    JOIN listed l ON l.bucket_name = s.bucket_name AND l.listed_at = s.previous_listed_at
),
later AS (SELECT * FROM steps JOIN listed USING (bucket_name, listed_at))
SELECT bucket_name, listed_at, object_key, previous_listed_at,
    CASE WHEN earlier.object_key IS NULL THEN 'added' WHEN later.object_key IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    earlier.size_bytes AS old_size, later.size_bytes AS new_size
FROM earlier FULL JOIN later USING (bucket_name, listed_at, previous_listed_at, object_key)
WHERE change_kind <> 'changed'
    OR earlier.size_bytes IS DISTINCT FROM later.size_bytes
    OR earlier.modified_at IS DISTINCT FROM later.modified_at

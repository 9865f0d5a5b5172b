WITH days AS (
    SELECT unnest(generate_series(min(received_at::DATE), max(received_at::DATE), INTERVAL 1 DAY))::DATE AS sweep_date
    FROM notifications
),
successes AS (
    SELECT event_id, object_key FROM records r JOIN objects o ON o.bucket_name = r.bucket_name AND object_key = raw_key
    WHERE record_pos = 1 AND is_whole AND is_safe
)
SELECT sweep_date,
    count(object_key) AS n_resized,
    count(event_id) - count(object_key) AS n_failed,
    count(DISTINCT object_key) AS n_deleted,
    200 AS status_code,
    if(n_deleted = 0, 'Bucket already empty.', 'Bucket emptied successfully.') AS body
FROM days LEFT JOIN notifications ON received_at::DATE = sweep_date LEFT JOIN successes USING (event_id)
GROUP BY sweep_date

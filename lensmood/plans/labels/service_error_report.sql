SELECT analyzed_at::DATE AS call_date,
    coalesce(error_code, if(response IS NULL, 'no_response', 'bad_response')) AS reason,
    count(*) AS n_failed,
    count(DISTINCT (bucket_name, object_key)) AS n_images,
    count(*) FILTER (last_good_at > analyzed_at) AS n_recovered,
    count(*) / max(calls_that_day) AS failure_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY analyzed_at::DATE) AS calls_that_day,
        max(analyzed_at) FILTER (usable) OVER (PARTITION BY bucket_name, object_key) AS last_good_at
    FROM label_calls
)
WHERE NOT usable GROUP BY ALL

WITH sets AS (
    SELECT bucket_name, object_key, analyzed_at, response_id,
        coalesce(list(label_name ORDER BY label_name) FILTER (label_name IS NOT NULL), []) AS labels
    FROM label_calls LEFT JOIN kept_entries USING (response_id) WHERE usable GROUP BY ALL
),
marked AS (
    SELECT *, labels IS DISTINCT FROM
        lag(labels) OVER (PARTITION BY bucket_name, object_key ORDER BY analyzed_at, response_id) AS opens
    FROM sets
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY bucket_name, object_key ORDER BY analyzed_at, response_id)::INT
        AS version_no
    FROM marked
)
SELECT bucket_name, object_key, version_no, labels, min(analyzed_at) AS valid_from,
    lead(min(analyzed_at)) OVER (PARTITION BY bucket_name, object_key ORDER BY version_no) AS valid_to,
    count(*) AS n_responses
FROM numbered GROUP BY bucket_name, object_key, version_no, labels

WITH known AS (
    SELECT tweet_id, response_id FROM attachments a LEFT JOIN label_calls c
        ON usable AND c.bucket_name = a.bucket_name AND c.object_key = a.object_key AND analyzed_at <= posted_at
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id, a.bucket_name, a.object_key ORDER BY analyzed_at DESC, response_id DESC
    ) = 1
),
pooled AS (
    SELECT tweet_id, list(label_name ORDER BY best DESC, label_name)[:10] AS labels
    FROM (
        SELECT tweet_id, label_name, max(confidence) AS best FROM known JOIN label_entries USING (response_id)
        WHERE label_name IS NOT NULL AND confidence BETWEEN 70 AND 100 GROUP BY ALL
    ) GROUP BY tweet_id
)
SELECT tweet_id, posted_at::DATE AS post_date, sentiment, coalesce(n_images, 0)::INT AS n_images,
    coalesce(n_analysed, 0)::INT AS n_analysed, coalesce(labels, []) AS labels
FROM posts LEFT JOIN tweet_classes USING (tweet_id) LEFT JOIN pooled USING (tweet_id)
LEFT JOIN (SELECT tweet_id, count(*) AS n_images, count(response_id) AS n_analysed FROM known GROUP BY ALL)
    USING (tweet_id)

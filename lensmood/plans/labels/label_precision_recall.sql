WITH cases AS (
    SELECT model_version, label_name, is_present, coalesce(confidence, 0) AS score,
        avg(is_present::INT) OVER (PARTITION BY model_version, label_name ORDER BY score DESC) AS precision_here
    FROM image_reviews
    JOIN (SELECT DISTINCT bucket_name, object_key, model_version FROM label_candidates) USING (bucket_name, object_key)
    LEFT JOIN version_scores USING (bucket_name, object_key, model_version, label_name)
    WHERE is_present IS NOT NULL
)
SELECT model_version, label_name,
    count(*) FILTER (score >= 70 AND is_present) AS tp, count(*) FILTER (score >= 70 AND NOT is_present) AS fp,
    count(*) FILTER (score < 70 AND is_present) AS fn, count(*) FILTER (score < 70 AND NOT is_present) AS tn,
    tp / nullif(tp + fp, 0) AS precision_at_70,
    tp / nullif(tp + fn, 0) AS recall_at_70,
    avg(precision_here) FILTER (is_present) AS average_precision
FROM cases GROUP BY model_version, label_name

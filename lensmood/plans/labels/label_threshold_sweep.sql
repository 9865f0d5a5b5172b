WITH passing AS (
    SELECT model_version, bucket_name, object_key, min_confidence::INT AS min_confidence,
        count(DISTINCT label_name) FILTER (confidence BETWEEN min_confidence AND 100 AND NOT isnan(confidence)) AS k
    FROM label_candidates, range(50, 100, 5) AS t(min_confidence) GROUP BY ALL
)
SELECT model_version, min_confidence, max_labels, count(*) AS n_images, sum(least(k, max_labels))::BIGINT AS n_labels,
    count(*) FILTER (k = 0) AS n_unlabelled, count(*) FILTER (k > max_labels) AS n_capped
FROM passing, (VALUES (5), (10), (20)) AS c(max_labels) GROUP BY ALL

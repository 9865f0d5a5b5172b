SELECT bucket_name, object_key, model_version,
    row_number() OVER (PARTITION BY bucket_name, object_key, model_version ORDER BY s.confidence DESC, label_name)::INT
        AS label_rank,
    label_name, round_even(s.confidence, 2) AS confidence
FROM version_scores s WHERE s.confidence >= 70
QUALIFY label_rank <= 10

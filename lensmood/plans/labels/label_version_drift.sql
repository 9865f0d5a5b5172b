WITH scores AS (
    SELECT label_name,
        max(confidence) FILTER (model_version = 'v1') AS v1, max(confidence) FILTER (model_version = 'v2') AS v2
    FROM version_scores JOIN (
        SELECT bucket_name, object_key FROM label_candidates WHERE model_version = 'v1'
        INTERSECT SELECT bucket_name, object_key FROM label_candidates WHERE model_version = 'v2'
    ) USING (bucket_name, object_key)
    GROUP BY bucket_name, object_key, label_name
)
SELECT label_name,
    count(*) FILTER (v1 >= 70 AND v2 >= 70) AS n_both,
    count(*) FILTER (v1 >= 70 AND coalesce(v2, 0) < 70) AS n_lost,
    count(*) FILTER (v2 >= 70 AND coalesce(v1, 0) < 70) AS n_gained,
    n_both / (n_both + n_lost + n_gained) AS agreement,
    avg(v1) FILTER (v2 IS NOT NULL) AS mean_v1,
    avg(v2) FILTER (v1 IS NOT NULL) AS mean_v2
FROM scores GROUP BY label_name HAVING n_both + n_lost + n_gained > 0

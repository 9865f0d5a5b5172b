WITH matches AS (
    SELECT lower(name) AS term, bucket_name, object_key, max(confidence) AS confidence
    FROM (
        SELECT *, unnest(list_append(coalesce(aliases, []), label_name)) AS name
        FROM image_labels LEFT JOIN label_taxonomy USING (label_name)
    ) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY confidence DESC, bucket_name, object_key)::INT AS hit_rank,
    bucket_name, object_key, confidence, count(*) OVER (PARTITION BY term) AS n_matches
FROM matches QUALIFY hit_rank <= 20

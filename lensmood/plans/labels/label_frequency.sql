SELECT label_name, count(*) AS n_images,
    count(*) / (SELECT count(DISTINCT (bucket_name, object_key)) FROM label_candidates) AS image_share,
    avg(confidence) AS mean_confidence,
    count(*) FILTER (label_rank = 1) AS n_leading,
    rank() OVER (ORDER BY count(*) DESC)::INT AS frequency_rank
FROM image_labels GROUP BY label_name

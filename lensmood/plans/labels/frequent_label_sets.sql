WITH RECURSIVE kept AS (SELECT * FROM image_labels WHERE label_rank <= 10),
subsets(bucket_name, object_key, labels) AS (
    SELECT bucket_name, object_key, [label_name] FROM kept
    UNION ALL
    SELECT bucket_name, object_key, list_append(labels, label_name)
    FROM subsets JOIN kept USING (bucket_name, object_key) WHERE label_name > labels[-1]
)
SELECT labels, len(labels)::INT AS set_size, count(*) AS n_images, count(*) / total AS support
FROM subsets, (SELECT count(*) AS total FROM kept WHERE label_rank = 1)
WHERE len(labels) >= 2 GROUP BY labels, total HAVING count(*) >= 3 AND 100 * count(*) >= total

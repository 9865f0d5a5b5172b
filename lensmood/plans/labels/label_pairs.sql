SELECT *, n_both * (SELECT count(DISTINCT (bucket_name, object_key)) FROM image_labels) / (n_a * n_b) AS lift,
    n_both / (n_a + n_b - n_both) AS jaccard
FROM frequent_pairs

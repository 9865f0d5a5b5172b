SELECT bucket_name, object_key AS image, label_name AS label, round_even(confidence, 2) AS confidence
FROM image_labels WHERE label_rank <= 10

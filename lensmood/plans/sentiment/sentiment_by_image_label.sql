SELECT label_name, count(DISTINCT tweet_id) AS n_tweets, count(DISTINCT (bucket_name, object_key)) AS n_images,
    count(DISTINCT tweet_id) FILTER (sentiment = 'POSITIVE') AS n_positive,
    count(DISTINCT tweet_id) FILTER (sentiment = 'NEGATIVE') AS n_negative,
    count(DISTINCT tweet_id) FILTER (sentiment = 'NEUTRAL') AS n_neutral,
    count(DISTINCT tweet_id) FILTER (sentiment = 'MIXED') AS n_mixed,
    (n_positive - n_negative) / n_tweets AS net_sentiment
FROM attachments JOIN tweet_classes USING (tweet_id) JOIN image_labels USING (bucket_name, object_key)
GROUP BY label_name

SELECT hashtag, count(*) AS n_tweets, count(DISTINCT author_id) AS n_authors,
    count(*) FILTER (sentiment = 'POSITIVE') AS n_positive, count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
    count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral, count(*) FILTER (sentiment = 'MIXED') AS n_mixed,
    (n_positive - n_negative) / n_tweets AS net_sentiment
FROM (
    SELECT DISTINCT tweet_id, author_id, sentiment, unnest(regexp_extract_all(lower(tweet), '#([\p{L}0-9_]+)', 1))
        AS hashtag
    FROM posts JOIN tweet_classes USING (tweet_id)
) GROUP BY hashtag

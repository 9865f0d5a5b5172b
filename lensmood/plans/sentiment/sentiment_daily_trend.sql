WITH days AS (
    SELECT unnest(generate_series(min(posted_at::DATE), max(posted_at::DATE), INTERVAL 1 DAY))::DATE AS post_date
        FROM posts
),
daily AS (
    SELECT post_date,
        count(*) FILTER (sentiment = 'POSITIVE') AS n_positive, count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
        count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral, count(*) FILTER (sentiment = 'MIXED') AS n_mixed,
        count(tweet_id) - count(sentiment) AS n_unscored, count(sentiment) AS scored
    FROM days LEFT JOIN posts ON posted_at::DATE = post_date LEFT JOIN tweet_classes USING (tweet_id) GROUP BY ALL
)
SELECT * EXCLUDE (scored), (n_positive - n_negative) / nullif(scored, 0) AS net_sentiment,
    sum(n_positive - n_negative) OVER week / nullif(sum(scored) OVER week, 0) AS net_7d
FROM daily WINDOW week AS (ORDER BY post_date ROWS 6 PRECEDING)

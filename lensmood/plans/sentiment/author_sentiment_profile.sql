WITH ordered AS (
    SELECT *, lag(sentiment) OVER timeline AS before, count(*) FILTER (sentiment <> 'NEGATIVE') OVER timeline AS breaks
    FROM posts JOIN tweet_classes USING (tweet_id) WHERE author_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY author_id ORDER BY posted_at, tweet_id)
)
SELECT author_id, count(*) AS n_tweets, count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
    count(*) FILTER (sentiment = 'NEGATIVE' AND before = 'POSITIVE') AS n_turns,
    max(run) AS longest_negative_run,
    last(sentiment ORDER BY posted_at, tweet_id) AS last_class, max(posted_at) AS last_posted_at
FROM (SELECT *, count(*) FILTER (sentiment = 'NEGATIVE') OVER (PARTITION BY author_id, breaks) AS run FROM ordered)
GROUP BY author_id

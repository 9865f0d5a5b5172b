WITH RECURSIVE links AS (
    SELECT c.tweet_id AS child, p.tweet_id AS parent FROM posts c JOIN posts p ON p.tweet_id = c.reply_to_id
    WHERE (p.posted_at, p.tweet_id) < (c.posted_at, c.tweet_id)
),
members(root_id, tweet_id, depth) AS (
    SELECT tweet_id, tweet_id, 0 FROM posts WHERE tweet_id NOT IN (SELECT child FROM links)
    UNION ALL SELECT root_id, child, depth + 1 FROM members JOIN links ON parent = tweet_id
)
SELECT root_id, count(*) AS n_tweets, max(depth) AS max_depth,
    count(*) FILTER (sentiment = 'POSITIVE') AS n_positive, count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
    max(sentiment) FILTER (depth = 0) AS root_class,
    last(sentiment ORDER BY posted_at, tweet_id) FILTER (sentiment IS NOT NULL) AS last_class
FROM members JOIN posts USING (tweet_id) LEFT JOIN tweet_classes USING (tweet_id)
GROUP BY root_id HAVING count(*) >= 2

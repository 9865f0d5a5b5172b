WITH judged AS (
    SELECT tweet_id, coalesce(lang, 'und') AS lang, r.sentiment AS human_class, c.sentiment AS service_class
    FROM posts JOIN tweet_classes c USING (tweet_id) JOIN tweet_reviews r USING (tweet_id)
    WHERE r.sentiment IN (SELECT class FROM classes)
)
SELECT lang, human_class, service_class, count(tweet_id) AS n_tweets,
    count(tweet_id) / nullif(sum(count(tweet_id)) OVER (PARTITION BY lang, human_class), 0) AS share_of_human,
    count(tweet_id) / nullif(sum(count(tweet_id)) OVER (PARTITION BY lang, service_class), 0) AS share_of_service
FROM (SELECT DISTINCT lang FROM judged) CROSS JOIN classes h(human_class) CROSS JOIN classes s(service_class)
LEFT JOIN judged USING (lang, human_class, service_class)
GROUP BY lang, human_class, service_class

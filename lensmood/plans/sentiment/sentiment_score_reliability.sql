SELECT class AS sentiment, least(floor(10 * score), 9)::INT AS band, count(*) AS n_tweets, avg(score) AS mean_score,
    avg(hit) AS observed_share, avg(pow(score - hit, 2)) AS brier
FROM (
    SELECT class, (r.sentiment = class)::INT AS hit,
        CASE class WHEN 'POSITIVE' THEN positive WHEN 'NEGATIVE' THEN negative WHEN 'NEUTRAL' THEN neutral
            ELSE mixed END
            AS score
    FROM tweet_scores JOIN tweet_reviews r USING (tweet_id), classes
    WHERE r.sentiment IN (SELECT class FROM classes)
) GROUP BY ALL

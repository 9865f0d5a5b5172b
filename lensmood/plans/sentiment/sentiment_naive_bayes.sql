WITH training AS (
    SELECT tweet_id, class FROM posts JOIN tweet_reviews USING (tweet_id) JOIN classes ON class = sentiment
    WHERE tweet <> '' AND posted_at < TIMESTAMP '2025-03-24'
),
seen AS (SELECT class, word, count(*) AS n FROM training JOIN post_words USING (tweet_id) GROUP BY ALL),
per_class AS (
    SELECT class, ln((SELECT count(*) FROM training t WHERE t.class = c.class) + 1) AS log_prior,
        (SELECT coalesce(sum(n), 0) FROM seen s WHERE s.class = c.class) + (SELECT count(DISTINCT word) FROM seen)
            AS divisor
    FROM classes c
),
joint AS (
    SELECT tweet_id, class,
        log_prior + coalesce(sum(ln((coalesce(n, 0) + 1) / divisor)) FILTER (word IS NOT NULL), 0) AS log_joint
    FROM posts CROSS JOIN per_class
    LEFT JOIN (SELECT * FROM post_words WHERE word IN (SELECT word FROM seen)) USING (tweet_id)
    LEFT JOIN seen USING (class, word)
    WHERE tweet <> '' AND posted_at >= TIMESTAMP '2025-03-24' GROUP BY tweet_id, class, log_prior
),
posterior AS (
    SELECT *, odds / sum(odds) OVER (PARTITION BY tweet_id) AS share, if(share < 1e-12, 0, share) AS p
    FROM (SELECT *, exp(log_joint - max(log_joint) OVER (PARTITION BY tweet_id)) AS odds FROM joint)
)
SELECT tweet_id, first(class ORDER BY p DESC, class) AS sentiment,
    max(p) FILTER (class = 'POSITIVE') AS positive, max(p) FILTER (class = 'NEGATIVE') AS negative,
    max(p) FILTER (class = 'NEUTRAL') AS neutral, max(p) FILTER (class = 'MIXED') AS mixed
FROM posterior GROUP BY tweet_id

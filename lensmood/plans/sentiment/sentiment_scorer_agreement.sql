WITH pairs AS (
    SELECT coalesce(lang, 'und') AS lang, c.sentiment AS service_class, l.sentiment AS lexicon_class
    FROM posts JOIN tweet_classes c USING (tweet_id) JOIN lexicon_scores l USING (tweet_id) WHERE used_lang = 'en'
),
chance AS (
    SELECT lang, sum(product) AS e FROM (
        SELECT lang, avg((service_class = class)::INT) * avg((lexicon_class = class)::INT) AS product
        FROM pairs, classes GROUP BY lang, class
    ) GROUP BY lang
)
SELECT lang, count(*) AS n_tweets, avg((service_class = lexicon_class)::INT) AS agreement,
    (agreement - e) / nullif(1 - e, 0) AS kappa
FROM pairs JOIN chance USING (lang) GROUP BY lang, e

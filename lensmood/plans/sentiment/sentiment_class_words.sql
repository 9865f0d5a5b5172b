WITH uses AS (
    SELECT sentiment, word, count(DISTINCT tweet_id) AS n_inside
    FROM post_words JOIN tweet_classes USING (tweet_id) GROUP BY ALL
),
ratios AS (
    SELECT *, (sum(n_inside) OVER (PARTITION BY word) - n_inside)::BIGINT AS n_outside,
        (n_inside + 1) / (n_outside + 1) AS ratio
    FROM uses
)
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY ratio DESC, word)::INT AS word_rank,
    word, n_inside, n_outside, ratio, word IN (SELECT lower(word) FROM sentiment_lexicon) AS in_lexicon
FROM ratios WHERE n_inside >= 3 QUALIFY word_rank <= 50

SELECT tweet_id, used_lang,
    CASE
        WHEN coalesce(tweet, '') = '' THEN 'invalid_text'
        WHEN sentiment IS NULL THEN 'unsupported_language'
        ELSE 'scored'
    END AS outcome,
    sentiment, round_even(greatest(positive, negative, neutral, mixed), 4) AS top_score
FROM (SELECT *, coalesce(lang, 'en') AS used_lang FROM posts)
LEFT JOIN (
    SELECT * FROM lexicon_scores WHERE used_lang IN (SELECT lang FROM sentiment_lexicon)
) USING (tweet_id, used_lang)

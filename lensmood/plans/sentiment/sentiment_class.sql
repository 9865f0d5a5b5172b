SELECT tweet_id, sentiment,
    CASE greatest(positive, negative, neutral, mixed)
        WHEN mixed THEN 'MIXED' WHEN negative THEN 'NEGATIVE' WHEN neutral THEN 'NEUTRAL' ELSE 'POSITIVE'
    END AS top_class
FROM tweet_scores

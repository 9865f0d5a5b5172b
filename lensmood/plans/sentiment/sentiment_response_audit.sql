SELECT response_id, tweet_id, sentiment AS given_class,
    CASE WHEN total IS NOT NULL THEN
        CASE best WHEN mixed THEN 'MIXED' WHEN negative THEN 'NEGATIVE' WHEN neutral THEN 'NEUTRAL' ELSE 'POSITIVE' END
    END AS top_class,
    total AS score_sum,
    CASE
        WHEN response IS NULL THEN 'no_response'
        WHEN body IS NULL THEN 'malformed'
        WHEN NOT has_class THEN 'bad_class'
        WHEN total IS NULL THEN 'missing_score'
        WHEN NOT is_valid THEN 'out_of_range'
        WHEN abs(total - 1) > 0.001 THEN 'bad_sum'
        WHEN best > CASE sentiment
            WHEN 'POSITIVE' THEN positive WHEN 'NEGATIVE' THEN negative WHEN 'NEUTRAL' THEN neutral ELSE mixed
        END THEN 'class_not_top'
        ELSE 'ok'
    END AS finding
FROM (
    SELECT *, positive + negative + neutral + mixed AS total, greatest(positive, negative, neutral, mixed) AS best
    FROM sentiment_calls
)

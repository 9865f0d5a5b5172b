SELECT tweet_id, unnest([1, 2, 3]) AS line_no,
    unnest([
        'Tweet: ' || tweet,
        '  Sentiment: ' || sentiment,
        printf('  Scores -> Positive: %.4f, Negative: %.4f, Neutral: %.4f, Mixed: %.4f', positive, negative, neutral,
            mixed)
    ]) AS line
FROM tweet_scores JOIN posts USING (tweet_id) WHERE tweet IS NOT NULL

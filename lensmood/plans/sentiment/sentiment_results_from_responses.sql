SELECT tweet_id, tweet, sentiment, round_even(positive, 4) AS positive, round_even(negative, 4) AS negative,
    round_even(neutral, 4) AS neutral, round_even(mixed, 4) AS mixed
FROM tweet_scores JOIN posts USING (tweet_id)

SELECT response_id, tweet_id, sentiment, positive, negative, neutral, mixed FROM sentiment_calls WHERE is_valid

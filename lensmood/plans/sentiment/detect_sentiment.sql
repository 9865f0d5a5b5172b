SELECT tweet_id, positive, negative, neutral, mixed FROM lexicon_scores WHERE used_lang = 'en'

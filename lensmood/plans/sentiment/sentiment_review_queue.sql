SELECT post_date, row_number() OVER (PARTITION BY post_date ORDER BY ordered[4] - ordered[3], tweet_id)::INT
    AS queue_rank,
    tweet_id, sentiment, ordered[4] - ordered[3] AS margin
FROM (
    SELECT *, posted_at::DATE AS post_date, list_sort([positive, negative, neutral, mixed]) AS ordered
    FROM posts JOIN tweet_scores USING (tweet_id) ANTI JOIN tweet_reviews USING (tweet_id) WHERE tweet IS NOT NULL
) QUALIFY queue_rank <= 20

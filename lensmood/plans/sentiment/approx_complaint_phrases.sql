WITH complaints AS (
    SELECT date_trunc('week', posted_at)::DATE AS week_start, regexp_extract_all(lower(tweet), '\p{L}+') AS words
    FROM posts JOIN tweet_classes USING (tweet_id) WHERE sentiment = 'NEGATIVE'
)
SELECT week_start, phrase, count(*) AS approx_count, sum(count(*)) OVER (PARTITION BY week_start)::BIGINT AS week_total
FROM (SELECT week_start, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS phrase FROM complaints)
GROUP BY week_start, phrase QUALIFY 200 * approx_count >= week_total

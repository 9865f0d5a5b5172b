-- The isotonic fit at a level is the greatest, over where a span around it starts, of the least
-- share of true verdicts over where that span ends.
WITH levels AS (
    SELECT model_version, floor(confidence)::INT AS score_level, count(*) AS n_reviews,
        count(*) FILTER (is_present) AS n_present
    FROM version_scores JOIN image_reviews USING (bucket_name, object_key, label_name)
    WHERE is_present IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT model_version, a.score_level AS low, b.score_level AS high,
        sum(b.n_present) OVER so_far / sum(b.n_reviews) OVER so_far AS share
    FROM levels a JOIN levels b USING (model_version) WHERE a.score_level <= b.score_level
    WINDOW so_far AS (PARTITION BY model_version, a.score_level ORDER BY b.score_level)
)
SELECT model_version, score_level, n_reviews, n_present, max(share) AS probability
FROM (
    SELECT levels.*, low, min(share) AS share
    FROM levels JOIN spans USING (model_version) WHERE score_level BETWEEN low AND high GROUP BY ALL
) GROUP BY ALL

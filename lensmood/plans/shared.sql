WITH
-- Objects with their format. A picture counts as whole if it ends the way its format does.
objects AS (
    SELECT *,
        regexp_matches(lower(object_key), '\.(jpg|jpeg|png)$') AS is_image_key,
        NOT list_has_any(string_split(object_key, '/'), ['', '.', '..']) AS is_safe,
        CASE
            WHEN hex(content_bytes) LIKE 'FFD8FF%' THEN 'JPEG'
            WHEN hex(content_bytes) LIKE '89504E470D0A1A0A%' THEN 'PNG'
            WHEN left(hex(content_bytes), 12) IN (hex('GIF87a'), hex('GIF89a')) THEN 'GIF'
            WHEN hex(content_bytes) LIKE '424D%' THEN 'BMP'
            WHEN hex(content_bytes) LIKE '52494646________57454250%' THEN 'WEBP'
            ELSE 'UNKNOWN'
        END AS real_format,
        CASE real_format
            WHEN 'JPEG' THEN hex(content_bytes) LIKE '%FFD9'
            WHEN 'PNG' THEN hex(content_bytes) LIKE '%49454E44AE426082'
            WHEN 'GIF' THEN hex(content_bytes) LIKE '%003B'
            ELSE real_format = 'BMP'
        END AS is_whole
    FROM stored_objects
),
notifications AS (
    SELECT DISTINCT event_id, received_at,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM upload_events
),
all_records AS (
    SELECT event_id, received_at, record_pos::INT AS record_pos,
        record ->> '$.s3.bucket.name' AS bucket_name,
        record ->> '$.s3.object.key' AS raw_key,
        if(regexp_full_match(raw_key, '([^%]|%[0-9A-Fa-f]{2})*'),
            coalesce(try(url_decode(replace(raw_key, '+', ' '))), raw_key), raw_key) AS decoded_key,
        (record ->> '$.s3.object.size')::BIGINT AS size_bytes,
        try_strptime(record ->> '$.eventTime', '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time,
        record ->> '$.userIdentity.principalId' AS uploader
    FROM notifications, unnest(json_extract(body, '$.Records[*]')) WITH ORDINALITY AS r(record, record_pos)
),
records AS (SELECT * FROM all_records WHERE bucket_name IS NOT NULL AND raw_key IS NOT NULL),
latest_listed AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM bucket_listings QUALIFY listed_at = max(listed_at) OVER (PARTITION BY bucket_name)
    ) WHERE object_key IS NOT NULL
),
label_calls AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(response) THEN response END AS body,
        coalesce(json_type(body, '$.Labels') = 'ARRAY', false) AS usable
    FROM label_responses
),
newest_usable AS (
    SELECT * FROM label_calls WHERE usable
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY analyzed_at DESC, response_id DESC) = 1
),
label_entries AS (
    SELECT response_id, label_pos::INT AS label_pos, entry,
        entry ->> 'Name' AS label_name, (entry ->> 'Confidence')::DOUBLE AS confidence
    FROM label_calls, unnest(json_extract(body, '$.Labels[*]')) WITH ORDINALITY AS e(entry, label_pos)
),
kept_entries AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY confidence DESC, label_name)::INT AS label_rank
    FROM (
        SELECT response_id, label_name, max(confidence) AS confidence FROM label_entries
        WHERE label_name IS NOT NULL AND confidence BETWEEN 70 AND 100 GROUP BY ALL
    ) QUALIFY label_rank <= 10
),
version_scores AS (
    SELECT bucket_name, object_key, model_version, label_name, max(confidence) AS confidence FROM label_candidates
    WHERE label_name IS NOT NULL AND confidence BETWEEN 0 AND 100 AND NOT isnan(confidence) GROUP BY ALL
),
image_labels AS (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY confidence DESC, label_name)
        AS label_rank
    FROM (
        SELECT bucket_name, object_key, label_name, max(confidence) AS confidence FROM version_scores
        WHERE confidence >= 70 GROUP BY ALL
    )
),
label_sizes AS (SELECT label_name, count(*) AS n FROM image_labels GROUP BY ALL),
frequent_pairs AS (
    SELECT a.label_name AS label_a, b.label_name AS label_b, count(*) AS n_both, size_a.n AS n_a, size_b.n AS n_b
    FROM image_labels a JOIN image_labels b USING (bucket_name, object_key)
    JOIN label_sizes size_a ON size_a.label_name = a.label_name
    JOIN label_sizes size_b ON size_b.label_name = b.label_name
    WHERE a.label_name < b.label_name GROUP BY ALL HAVING count(*) >= 3
),
classes(class) AS (VALUES ('POSITIVE'), ('NEGATIVE'), ('NEUTRAL'), ('MIXED')),
posts AS (SELECT DISTINCT * FROM tweets),
post_words AS (SELECT tweet_id, unnest(regexp_extract_all(lower(tweet), '\p{L}+')) AS word FROM posts),
attachments AS (
    SELECT DISTINCT tweet_id, posted_at, entry.bucket_name, entry.object_key FROM posts, unnest(media) AS m(entry)
    WHERE entry.bucket_name IS NOT NULL AND entry.object_key IS NOT NULL
),
sentiment_calls AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(response) THEN CASE WHEN json_type(response) = 'OBJECT' THEN response END END AS body,
        body ->> 'Sentiment' AS sentiment,
        (body ->> '$.SentimentScore.Positive')::DOUBLE AS positive,
        (body ->> '$.SentimentScore.Negative')::DOUBLE AS negative,
        (body ->> '$.SentimentScore.Neutral')::DOUBLE AS neutral,
        (body ->> '$.SentimentScore.Mixed')::DOUBLE AS mixed,
        coalesce(sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED'), false) AS has_class,
        coalesce(has_class AND positive BETWEEN 0 AND 1 AND negative BETWEEN 0 AND 1
            AND neutral BETWEEN 0 AND 1 AND mixed BETWEEN 0 AND 1, false) AS is_valid
    FROM sentiment_responses
),
tweet_classes AS (
    SELECT tweet_id, sentiment FROM sentiment_calls WHERE has_class
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY scored_at DESC, response_id DESC) = 1
),
tweet_scores AS (
    SELECT tweet_id, sentiment, positive, negative, neutral, mixed FROM sentiment_calls WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY scored_at DESC, response_id DESC) = 1
),
-- Every text scored with every language of the lexicon, and with English in any case.
lexicon_scores AS (
    SELECT tweet_id, used_lang,
        2 * (p - least(p, n)) / (2 * (p + n) + 1) AS positive,
        2 * (n - least(p, n)) / (2 * (p + n) + 1) AS negative,
        1 / (2 * (p + n) + 1) AS neutral,
        4 * least(p, n) / (2 * (p + n) + 1) AS mixed,
        CASE greatest(positive, negative, neutral, mixed)
            WHEN mixed THEN 'MIXED' WHEN negative THEN 'NEGATIVE' WHEN neutral THEN 'NEUTRAL' ELSE 'POSITIVE'
        END AS sentiment
    FROM (
        SELECT tweet_id, used_lang, coalesce(p, 0) AS p, coalesce(n, 0) AS n
        FROM posts CROSS JOIN (SELECT lang AS used_lang FROM sentiment_lexicon UNION SELECT 'en')
        LEFT JOIN (
            SELECT tweet_id, lang AS used_lang,
                count(*) FILTER (polarity = 'positive') AS p, count(*) FILTER (polarity = 'negative') AS n
            FROM post_words JOIN (SELECT DISTINCT lower(word) AS word, lang, polarity FROM sentiment_lexicon)
                USING (word)
            GROUP BY ALL
        ) USING (tweet_id, used_lang)
        WHERE tweet <> ''
    )
)

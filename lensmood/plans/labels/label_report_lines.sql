WITH newest AS (
    SELECT * FROM label_calls
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY analyzed_at DESC, response_id DESC) = 1
)
SELECT bucket_name, object_key, 1 AS line_no, 'Analyzing: ' || object_key || ' ...' AS line FROM newest
UNION ALL
SELECT bucket_name, object_key, label_rank + 1, printf('  - %s: %.2f%%', label_name, confidence)
FROM newest JOIN kept_entries USING (response_id)
UNION ALL
SELECT bucket_name, object_key, 2, '  Error analyzing ' || object_key || ': ' || coalesce(error_code, 'bad_response')
FROM newest WHERE NOT usable

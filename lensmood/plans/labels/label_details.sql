SELECT response_id, label_pos, kind, detail_pos::INT AS detail_pos, bucket_name, object_key, label_name,
    detail ->> 'Name' AS detail_name
FROM (
    SELECT response_id, label_pos, label_name, kind, unnest(details) AS detail, generate_subscripts(details, 1)
        AS detail_pos
    FROM (
        SELECT *, 'parent' AS kind, json_extract(entry, '$.Parents[*]') AS details FROM label_entries
        UNION ALL SELECT *, 'category', json_extract(entry, '$.Categories[*]') FROM label_entries
        UNION ALL SELECT *, 'alias', json_extract(entry, '$.Aliases[*]') FROM label_entries
    )
) JOIN label_calls USING (response_id)
WHERE label_name IS NOT NULL

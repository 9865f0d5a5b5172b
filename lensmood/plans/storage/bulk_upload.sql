SELECT bucket_name, object_key,
    if(is_safe, 'written', 'unsafe_key') AS outcome,
    if(is_safe, octet_length(content_bytes), NULL) AS size_bytes,
    if(is_safe, sha256(content_bytes), NULL) AS sha256,
    if(is_safe, content_type, NULL) AS content_type
FROM objects

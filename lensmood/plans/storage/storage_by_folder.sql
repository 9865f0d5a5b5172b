SELECT bucket_name, left(object_key, cut) AS folder,
    count(*) AS n_objects,
    count(*) FILTER (regexp_matches(lower(object_key), '\.(jpg|jpeg|png)$')) AS n_images,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(size_bytes) FILTER (modified_at < listed_at - INTERVAL 7 DAY), 0)::BIGINT AS expired_bytes
FROM (SELECT *, unnest(range(length(object_key) + 1)) AS cut FROM latest_listed)
WHERE cut = 0 OR object_key[cut] = '/'
GROUP BY ALL

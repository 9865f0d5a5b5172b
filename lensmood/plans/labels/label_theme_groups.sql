WITH RECURSIVE links AS (
    SELECT unnest([label_a, label_b]) AS a, unnest([label_b, label_a]) AS b
    FROM frequent_pairs WHERE 5 * n_both >= n_a + n_b - n_both
),
connected(label_name, other) AS (
    SELECT label_name, label_name FROM label_sizes
    UNION SELECT label_name, b FROM connected JOIN links ON a = other
)
SELECT label_name, min(other) AS group_name, count(*)::INT AS group_size,
    (SELECT count(*) FROM links WHERE a = label_name)::INT AS n_links
FROM connected GROUP BY label_name

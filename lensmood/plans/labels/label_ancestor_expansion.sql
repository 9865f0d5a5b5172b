WITH RECURSIVE edges AS (SELECT label_name AS child, unnest(parents) AS parent FROM label_taxonomy),
walks(origin, reached, trail) AS (
    SELECT label_name, label_name, [label_name] FROM label_sizes
    UNION ALL
    SELECT origin, parent, list_append(trail, parent) FROM walks JOIN edges ON child = reached
    WHERE NOT list_contains(trail, parent)
)
SELECT bucket_name, object_key, reached AS label_name, min(len(trail) - 1)::INT AS n_steps, max(confidence)
    AS confidence
FROM image_labels JOIN walks ON origin = label_name GROUP BY ALL

WITH boxes AS (
    SELECT *,
        (instance ->> '$.BoundingBox.Left')::DOUBLE AS x, (instance ->> '$.BoundingBox.Width')::DOUBLE AS w,
        (instance ->> '$.BoundingBox.Top')::DOUBLE AS y, (instance ->> '$.BoundingBox.Height')::DOUBLE AS h
    FROM newest_usable JOIN label_entries USING (response_id),
        unnest(json_extract(entry, '$.Instances[*]')) WITH ORDINALITY AS i(instance, instance_pos)
    WHERE label_name IS NOT NULL AND confidence BETWEEN 70 AND 100
)
SELECT bucket_name, object_key, label_pos, instance_pos::INT AS instance_pos, label_name,
    (instance ->> 'Confidence')::DOUBLE AS instance_confidence,
    least(greatest(x, 0), 1) * 300 AS x_min, least(greatest(x + w, 0), 1) * 300 AS x_max,
    least(greatest(y, 0), 1) * 300 AS y_min, least(greatest(y + h, 0), 1) * 300 AS y_max
FROM boxes WHERE x + y + w + h IS NOT NULL AND x_min < x_max AND y_min < y_max

SELECT * FROM label_candidates WHERE label_name IS NOT NULL AND confidence BETWEEN 70 AND 100 AND NOT isnan(confidence)

SELECT response_id, label_pos, bucket_name, object_key, label_name, confidence
FROM label_entries JOIN label_calls USING (response_id)

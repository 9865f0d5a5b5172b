SELECT event_id, bucket_name, raw_key FROM records WHERE record_pos = 1

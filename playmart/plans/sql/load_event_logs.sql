SELECT * EXCLUDE (file_key, raw_record) FROM staged_events

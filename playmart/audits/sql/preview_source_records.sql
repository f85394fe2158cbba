SELECT if(table_name = 'staging_events', 'log_data', 'song_data') AS dataset,
       (row_number() OVER (PARTITION BY table_name ORDER BY file_key, line_no) - 1)::INT AS record_no,
       file_key, line_no, raw_record
FROM raw_records QUALIFY record_no < 3

SELECT table_name, false AS is_temporary, row_count FROM star_sizes
UNION ALL SELECT 'staging_events', true, count(*) FROM log_events
UNION ALL SELECT 'staging_songs', true, count(*) FROM song_records

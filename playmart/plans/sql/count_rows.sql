SELECT 'log_events' AS table_name, count(*) AS row_count FROM log_events
UNION ALL SELECT 'song_records', count(*) FROM song_records

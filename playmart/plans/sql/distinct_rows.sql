SELECT DISTINCT * EXCLUDE (delivered_at) FROM song_records

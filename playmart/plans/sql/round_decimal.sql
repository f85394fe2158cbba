SELECT song_id, duration, round(duration, 3)::DECIMAL(8, 3) AS match_length FROM song_records

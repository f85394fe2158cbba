SELECT ts, user_id, session_id, song, length, song_id, artist_id
FROM log_events
LEFT JOIN (SELECT DISTINCT title, round(duration, 3) AS rounded, song_id, artist_id FROM song_records)
    ON song = title AND round(length, 3) = rounded

SELECT column_name, key_value, count(*) AS fact_rows
FROM (
    SELECT 'user_id' AS column_name, user_id::VARCHAR AS key_value FROM facts ANTI JOIN early_events USING (user_id)
    UNION ALL SELECT 'song_id', song_id FROM facts ANTI JOIN song_records USING (song_id)
    UNION ALL SELECT 'artist_id', artist_id FROM facts ANTI JOIN early_songs USING (artist_id)
    UNION ALL SELECT 'start_time', epoch_ms(start_time)::VARCHAR FROM facts ANTI JOIN early_facts USING (start_time)
)
WHERE key_value IS NOT NULL
GROUP BY ALL

SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM user_dimension
    UNION ALL SELECT 'songs', song_id FROM song_dimension
    UNION ALL SELECT 'artists', artist_id FROM artist_dimension
    UNION ALL SELECT 'times', epoch_ms(start_time)::VARCHAR FROM time_dimension
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1

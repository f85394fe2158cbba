WITH old_facts AS (
    SELECT DISTINCT epoch_ms(ts::BIGINT) AS start_time,
           user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM log_events LEFT JOIN early_songs ON song = title AND round(length, 3) = round(duration, 3)
)
SELECT *, 'insert' AS action FROM (FROM facts EXCEPT FROM old_facts)
UNION ALL SELECT *, 'delete' FROM (FROM old_facts EXCEPT FROM facts)

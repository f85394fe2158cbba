WITH migrated AS (
    SELECT epoch_ms(ts::BIGINT) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
           min(page) AS page, min(raw_record ->> '$.client.app') AS app
    FROM staged_events LEFT JOIN staged_songs ON song = title AND round(length, 3) = round(duration, 3)
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
                    artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
       ) - 1 AS songplay_id, *
FROM migrated

SELECT row_number() OVER (
           ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
                    artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
       ) - 1 AS songplay_id,
       *
FROM facts

SELECT row_number() OVER (
           ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
                    artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
       ) - 1 AS songplay_id,
       f.* EXCLUDE (first_folder),
       weekofyear(start_time)::SMALLINT AS week,
       dayofweek(start_time)::SMALLINT AS weekday,
       (SELECT count(*) FROM staged_users u WHERE u.user_id = f.user_id) AS user_rows,
       (SELECT count(*) FROM staged_song_rows s WHERE s.song_id = f.song_id) AS song_rows,
       (SELECT count(*) FROM staged_artist_rows a WHERE a.artist_id = f.artist_id) AS artist_rows
FROM staged_facts f

SELECT row_number() OVER (
           ORDER BY run_no, start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
                    artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
       ) - 1 AS songplay_id,
       *
FROM (SELECT *, 1 AS run_no FROM early_facts UNION ALL SELECT *, 2 FROM (FROM facts EXCEPT FROM early_facts))

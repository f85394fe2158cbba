WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, song_id FROM facts
          WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL)
),
pairs AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions,
           count(*) / sqrt(max(a.sessions) * max(b.sessions)) AS similarity
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id GROUP BY ALL HAVING shared_sessions >= 2
)
SELECT song_id,
       (row_number() OVER (PARTITION BY song_id
                           ORDER BY round(similarity, 9) DESC, other_song_id))::INT AS neighbour_rank,
       other_song_id, shared_sessions, similarity
FROM pairs QUALIFY neighbour_rank <= 10

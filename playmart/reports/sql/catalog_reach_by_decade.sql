WITH per_song AS (
    SELECT song_id, (min(year) FILTER (year > 0) // 10 * 10)::INT AS decade,
           (SELECT count(*) FROM facts WHERE facts.song_id = s.song_id) AS n
    FROM song_records s WHERE song_id IS NOT NULL GROUP BY song_id
),
ranked AS (
    SELECT *, 2 * (sum(n) OVER (PARTITION BY decade ORDER BY n DESC, song_id) - n)
              < sum(n) OVER (PARTITION BY decade) AS needed
    FROM per_song
)
SELECT decade, count(*) AS songs, count(*) FILTER (n > 0) AS played_songs, sum(n)::BIGINT AS plays,
       played_songs / songs AS reach, count(*) FILTER (needed) AS songs_for_half
FROM ranked GROUP BY decade

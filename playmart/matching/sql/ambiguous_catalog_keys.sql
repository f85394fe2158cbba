WITH shared AS (
    SELECT title, round(duration, 3)::DECIMAL(8, 3) AS rounded_duration, count(DISTINCT song_id) AS songs,
           list(DISTINCT song_id ORDER BY song_id) AS song_ids, count(DISTINCT artist_id) AS artists
    FROM song_records WHERE title IS NOT NULL AND duration IS NOT NULL AND song_id IS NOT NULL
    GROUP BY ALL HAVING songs > 1
)
SELECT *, (SELECT count(*) FROM unique_events WHERE song = title AND round(length, 3) = rounded_duration) AS events
FROM shared

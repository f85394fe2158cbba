SELECT artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners, max(event_time) AS last_played,
       EXISTS (FROM song_records WHERE title = song) AS title_known
FROM unique_plays ANTI JOIN song_records ON song = title AND round(length, 3) = round(duration, 3)
WHERE song IS NOT NULL
GROUP BY artist, song

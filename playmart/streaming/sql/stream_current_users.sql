SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(level ORDER BY ts, item_in_session NULLS FIRST, level) FILTER (level IS NOT NULL) AS level,
       last(song ORDER BY ts, item_in_session NULLS FIRST, song)
           FILTER (page = 'NextSong' AND song IS NOT NULL) AS last_song
FROM unique_events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id

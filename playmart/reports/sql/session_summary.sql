SELECT session_id, user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0)::DECIMAL(24, 6) AS play_seconds,
       first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM unique_events WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL

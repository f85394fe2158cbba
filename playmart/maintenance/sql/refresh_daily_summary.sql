SELECT event_date, level, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT user_id) AS users,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0)::DECIMAL(24, 6) AS play_seconds,
       max(max(first_delivered_at)) OVER (PARTITION BY event_date) >= '2021-01-01' AS refreshed
FROM unique_events WHERE ts IS NOT NULL GROUP BY event_date, level

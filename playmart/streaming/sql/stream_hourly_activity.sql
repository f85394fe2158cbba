SELECT date_trunc('hour', event_time) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT user_id) AS users
FROM unique_events WHERE ts IS NOT NULL GROUP BY ALL

WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM unique_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM gaps)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM numbered GROUP BY user_id, visit

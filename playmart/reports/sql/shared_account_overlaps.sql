WITH spans AS (
    SELECT user_id, session_id, min(ts) AS begins, max(ts) AS ends, min(nullif(location, '')) AS place
    FROM log_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
met AS (
    SELECT a.user_id, count(*) > 1 AS has_company, bool_or(a.place <> b.place) AS elsewhere,
           count(*) FILTER (b.begins <= a.begins) AS running
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.begins <= b.ends AND b.begins <= a.ends
    GROUP BY a.user_id, a.session_id
)
SELECT user_id, count(*) AS sessions, count(*) FILTER (has_company) AS overlapping_sessions,
       count(*) FILTER (elsewhere) AS cross_place_sessions, max(running) AS peak_sessions
FROM met GROUP BY user_id HAVING overlapping_sessions > 0

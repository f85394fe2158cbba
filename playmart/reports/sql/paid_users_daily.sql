WITH used AS (SELECT * FROM unique_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')),
closing AS (SELECT user_id, event_date AS day, last(level ORDER BY ts, level) AS level FROM used GROUP BY ALL),
levels AS (
    SELECT event_date, user_id, arg_max(level, day) AS today, arg_max(level, day) FILTER (day < event_date) AS yesterday
    FROM (SELECT DISTINCT event_date FROM used) JOIN closing ON day <= event_date GROUP BY ALL
)
SELECT event_date, count(*) FILTER (today = 'paid') AS paid_users, count(*) FILTER (today = 'free') AS free_users,
       count(*) FILTER (today = 'paid' AND yesterday = 'free') AS upgrades,
       count(*) FILTER (today = 'free' AND yesterday = 'paid') AS downgrades,
       count(*) FILTER (today = 'paid' AND yesterday IS NULL) AS new_paid
FROM levels GROUP BY event_date

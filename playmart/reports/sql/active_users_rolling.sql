WITH active AS (
    SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM unique_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date

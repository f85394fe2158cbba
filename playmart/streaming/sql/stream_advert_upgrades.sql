WITH signals AS (
    SELECT DISTINCT user_id, event_time, page
    FROM unique_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT u.user_id, u.event_time AS upgraded_at, count(a.event_time) AS adverts, max(a.event_time) AS last_advert_at
FROM (FROM signals WHERE page = 'Confirm Upgrade') u
LEFT JOIN (FROM signals WHERE page = 'Advert') a
    ON a.user_id = u.user_id AND a.event_time BETWEEN u.event_time - INTERVAL 30 MINUTES AND u.event_time
GROUP BY ALL

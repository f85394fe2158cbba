WITH entered AS (
    SELECT user_id, min(ts)::BIGINT AS entry FROM log_events
    WHERE page = 'Advert' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
),
offered AS (
    SELECT *, (SELECT min(ts) FROM log_events e
               WHERE e.user_id = u.user_id AND page = 'Upgrade' AND ts BETWEEN entry AND entry + 604800000) AS offer
    FROM entered u
),
converted AS (
    SELECT *, (SELECT min(ts) FROM log_events e
               WHERE e.user_id = u.user_id AND page = 'Confirm Upgrade'
                 AND ts BETWEEN offer AND entry + 604800000) AS sale
    FROM offered u
)
SELECT date_trunc('week', epoch_ms(entry))::DATE AS entry_week, count(*) AS entered_users, count(offer) AS offer_users,
       count(sale) AS converted_users, avg((sale::BIGINT - entry) / 1000) AS mean_seconds_to_convert
FROM converted GROUP BY ALL

WITH standing AS (
    SELECT user_id, event_time, max(level) AS level FROM unique_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM standing QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, (row_number() OVER history)::INT AS version_no, level, event_time AS valid_from,
       lead(event_time) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY event_time)

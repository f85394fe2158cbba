WITH delays AS (
    SELECT event_date, last_delivered_at > first_delivered_at AS resent,
           floor(epoch_us(first_delivered_at) / 1000)::BIGINT - ts::BIGINT AS delay
    FROM unique_events WHERE ts IS NOT NULL
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY event_date ORDER BY delay)
              // count(*) OVER (PARTITION BY event_date) AS pct
    FROM delays
)
SELECT event_date, count(*) AS events, count(*) FILTER (resent) AS resent_events,
       count(*) FILTER (delay > 86400000) AS late_events, min(delay) FILTER (pct >= 50) AS median_delay_ms,
       min(delay) FILTER (pct >= 99) AS p99_delay_ms, max(delay) AS max_delay_ms
FROM ranked GROUP BY event_date

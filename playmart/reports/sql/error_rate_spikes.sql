WITH days AS (
    SELECT event_date, count(*) AS requests, count(*) FILTER (status >= 400) AS errors
    FROM unique_events WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY ALL
)
SELECT *, errors / requests AS error_rate, sum(errors) OVER week / sum(requests) OVER week AS baseline_rate,
       coalesce(errors >= 5 AND errors * sum(requests) OVER week > 3 * requests * sum(errors) OVER week,
                false) AS is_spike
FROM days
WINDOW week AS (ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)

WITH staged AS (
    SELECT event_date, sum(copies)::BIGINT AS staged_rows, count(*) AS distinct_events FROM unique_events GROUP BY ALL
),
joined AS (
    SELECT epoch_ms(ts::BIGINT)::DATE AS event_date, count(*) AS joined_rows
    FROM log_events LEFT JOIN song_records ON song = title AND round(length, 3) = round(duration, 3) GROUP BY ALL
),
loaded AS (
    SELECT start_time::DATE AS event_date, count(*) AS fact_rows, count(song_id) AS matched_facts
    FROM facts GROUP BY ALL
)
SELECT staged.*, joined_rows, fact_rows, matched_facts
FROM staged
JOIN joined ON staged.event_date IS NOT DISTINCT FROM joined.event_date
JOIN loaded ON staged.event_date IS NOT DISTINCT FROM loaded.event_date

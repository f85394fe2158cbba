WITH lines AS (SELECT file_key, count(*) AS records FROM raw_records WHERE table_name = 'staging_events' GROUP BY ALL)
SELECT lines.file_key, count(e.file_key) AS accepted, records - accepted AS rejected,
       epoch_ms(min(ts)::BIGINT) AS first_event, epoch_ms(max(ts)::BIGINT) AS last_event,
       count(DISTINCT user_id) AS users
FROM lines LEFT JOIN staged_events e ON e.file_key = lines.file_key
GROUP BY lines.file_key, records

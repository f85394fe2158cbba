WITH converted AS (
    SELECT file_key, line_no, map(list(column_name), list(if(reason IS NULL, number, NULL))) AS number
    FROM raw_values WHERE table_name = 'staging_events' GROUP BY ALL
)
SELECT file_key, line_no, number['item_in_session']::INT AS item_in_session, number['length']::DECIMAL(10, 6) AS length,
       number['registration']::DECIMAL(13, 0) AS registration, number['session_id']::BIGINT AS session_id,
       number['status']::SMALLINT AS status, number['ts']::DECIMAL(13, 0) AS ts, number['user_id']::BIGINT AS user_id
FROM converted

SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM log_events) AS total_rows
FROM (SELECT song, artist, user_id::VARCHAR AS user_id, location FROM log_events)
    UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (song, artist, user_id, location))
GROUP BY column_name, key_value
HAVING count(*) >= (SELECT count(*) // 500 FROM log_events)

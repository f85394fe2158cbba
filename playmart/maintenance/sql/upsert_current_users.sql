WITH ranked AS (
    SELECT user_id, first_name, last_name, gender, level, epoch_ms(ts::BIGINT) AS last_seen, delivered_at,
           row_number() OVER (
               PARTITION BY user_id
               ORDER BY ts DESC, item_in_session DESC, level DESC, last_name DESC, first_name DESC, gender DESC
           ) AS place
    FROM log_events WHERE user_id IS NOT NULL
),
earlier AS (
    SELECT user_id, arg_min([first_name, last_name, gender, level, last_seen::VARCHAR], place) AS details
    FROM ranked WHERE delivered_at < '2021-01-01' GROUP BY user_id
)
SELECT user_id, first_name, last_name, gender, level, last_seen,
       CASE WHEN details IS NULL THEN 'inserted'
            WHEN details IS DISTINCT FROM [first_name, last_name, gender, level, last_seen::VARCHAR] THEN 'updated'
            ELSE 'unchanged' END AS last_action
FROM ranked LEFT JOIN earlier USING (user_id)
WHERE place = 1

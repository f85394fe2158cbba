SELECT session_id,
       lag(item, 1, -1) OVER (PARTITION BY session_id ORDER BY item) + 1 AS first_missing,
       item - 1 AS last_missing,
       item::BIGINT - first_missing AS missing_items
FROM (SELECT DISTINCT session_id, item_in_session AS item FROM log_events WHERE session_id IS NOT NULL AND item >= 0)
QUALIFY missing_items > 0

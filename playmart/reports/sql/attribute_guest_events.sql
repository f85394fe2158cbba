WITH guests AS (
    SELECT session_id, ts, event_time, count(*) AS guest_events FROM unique_events
    WHERE user_id IS NULL AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT g.session_id, event_time, guest_events, user_id, (e.ts - g.ts)::BIGINT AS offset_ms
FROM guests g
LEFT JOIN log_events e ON e.session_id = g.session_id AND user_id IS NOT NULL AND abs(e.ts - g.ts) <= 1800000
QUALIFY row_number() OVER (PARTITION BY g.session_id, g.ts ORDER BY abs(offset_ms), offset_ms DESC, user_id) = 1

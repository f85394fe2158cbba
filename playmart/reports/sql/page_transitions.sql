WITH moves AS (
    SELECT page AS from_page, lead(page) OVER visit AS to_page, (lead(ts) OVER visit - ts)::BIGINT AS gap
    FROM unique_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session NULLS FIRST, page)
)
SELECT from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(gap) AS mean_gap_ms
FROM moves GROUP BY from_page, to_page

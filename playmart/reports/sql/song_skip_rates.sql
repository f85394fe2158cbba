WITH followed AS (
    SELECT artist, song, length,
           min(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts::BIGINT
                         RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts AS gap
    FROM unique_plays WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (gap < length * 500) AS skips,
       skips / judged_plays AS skip_rate
FROM followed WHERE gap IS NOT NULL AND song IS NOT NULL AND length > 0
GROUP BY artist, song

WITH plays AS (
    SELECT ts::BIGINT AS begins, ts::BIGINT + ceil(length * 1000)::BIGINT AS ends
    FROM unique_plays WHERE ts IS NOT NULL AND length > 0
),
moments AS (
    SELECT begins AS moment, 1 AS change FROM plays
    UNION ALL SELECT ends, -1 FROM plays
    UNION ALL SELECT unnest(range(floor(begins / 3600000)::BIGINT * 3600000, ends, 3600000)), 0 FROM plays
),
swept AS (SELECT *, sum(change) OVER (ORDER BY moment) AS running FROM moments)
SELECT date_trunc('hour', epoch_ms(moment)) AS hour_start, max(running)::BIGINT AS peak_plays,
       epoch_ms(first(moment ORDER BY running DESC, moment)) AS peak_at, count(*) FILTER (change = 1) AS started_plays
FROM swept GROUP BY ALL HAVING peak_plays > 0

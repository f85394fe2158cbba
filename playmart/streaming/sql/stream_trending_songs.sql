WITH listens AS (
    SELECT epoch_ms((floor(ts::BIGINT / 21600000)::BIGINT - unnest(range(4))) * 21600000) AS period_start,
           artist, song, user_id
    FROM unique_plays WHERE user_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
),
counted AS (SELECT period_start, artist, song, count(DISTINCT user_id) AS listeners FROM listens GROUP BY ALL)
SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY listeners DESC, artist, song))::INT AS chart_rank,
       artist, song, listeners
FROM counted QUALIFY chart_rank <= 10

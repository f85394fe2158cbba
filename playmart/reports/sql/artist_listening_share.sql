WITH credited AS (
    SELECT *, count(*) OVER (PARTITION BY title, rounded) AS ways
    FROM (SELECT DISTINCT title, round(duration, 3) AS rounded, artist_id FROM song_records WHERE artist_id IS NOT NULL)
),
credits AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, user_id, artist_id, length::DOUBLE / ways AS credit,
           credit / sum(credit) OVER (PARTITION BY month_start) AS of_pool,
           credit / sum(credit) OVER (PARTITION BY month_start, user_id) AS of_user,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS users
    FROM unique_plays JOIN credited ON song = title AND round(length, 3) = rounded
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND length > 0
)
SELECT month_start, artist_id, sum(credit) AS seconds, count(DISTINCT user_id) AS listeners,
       sum(of_pool) AS pooled_share, sum(of_user / users) AS listener_share
FROM credits GROUP BY ALL

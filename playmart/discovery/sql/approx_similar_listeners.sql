WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, artist FROM unique_plays WHERE user_id IS NOT NULL AND artist IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_artists,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM tastes a JOIN tastes b ON a.artist = b.artist AND a.user_id < b.user_id
GROUP BY ALL HAVING similarity >= 0.5

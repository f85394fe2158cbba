WITH listed AS (
    SELECT title, round(duration, 3) AS rounded, song_id, min(delivered_at) AS listed_at
    FROM song_records WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT song_id, count(*) AS matched_events, count(*) FILTER (first_delivered_at < listed_at) AS waited_events,
       count(DISTINCT user_id) AS listeners
FROM unique_events JOIN listed ON song = title AND round(length, 3) = rounded
GROUP BY song_id

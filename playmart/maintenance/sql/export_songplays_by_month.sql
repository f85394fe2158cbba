SELECT year(start_time)::SMALLINT AS year, month(start_time)::SMALLINT AS month, count(*) AS fact_rows,
       count(song_id) AS matched_rows, count(DISTINCT user_id) AS users,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM facts GROUP BY ALL

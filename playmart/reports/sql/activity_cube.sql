SELECT grouping(weekday, hour, level)::INT AS rolled_up, weekday, hour, level, count(*) AS fact_rows,
       count(song_id) AS matched_rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs
FROM facts LEFT JOIN time_dimension USING (start_time)
GROUP BY CUBE (weekday, hour, level)
HAVING fact_rows > 0

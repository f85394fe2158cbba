WITH u AS (
    SELECT * EXCLUDE (level) FROM user_dimension
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_name, last_name, gender) = 1
),
s AS (
    SELECT song_id, title, year AS release_year, duration FROM song_dimension
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, year, duration) = 1
),
a AS (
    SELECT artist_id, name AS artist_name, location AS artist_location FROM artist_dimension
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location) = 1
)
SELECT facts.*, first_name, last_name, gender, title, release_year, duration, artist_name, artist_location,
       hour, week, weekday
FROM facts
LEFT JOIN u USING (user_id)
LEFT JOIN s USING (song_id)
LEFT JOIN a USING (artist_id)
LEFT JOIN time_dimension USING (start_time)

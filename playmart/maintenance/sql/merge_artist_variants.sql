WITH records AS (SELECT DISTINCT * EXCLUDE (delivered_at) FROM song_records WHERE artist_id IS NOT NULL),
names AS (
    SELECT artist_id, artist_name AS name FROM records WHERE name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
),
homes AS (
    SELECT artist_id, artist_location AS location FROM records WHERE location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
),
positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude FROM records
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
),
counts AS (
    SELECT artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
           count(DISTINCT song_id) AS songs
    FROM records GROUP BY artist_id
)
SELECT artist_id, name, location, latitude, longitude, variants, songs
FROM counts LEFT JOIN names USING (artist_id) LEFT JOIN homes USING (artist_id) LEFT JOIN positions USING (artist_id)

WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(trim(split_part(lower(artist_name), ' feat. ', 1), ' '), '') AS name
    FROM song_records WHERE artist_id IS NOT NULL
),
links AS (SELECT DISTINCT a.artist_id AS one, b.artist_id AS two FROM names a JOIN names b USING (name)),
reached (artist_id, origin) AS (
    SELECT artist_id, artist_id FROM names ANTI JOIN links ON artist_id = one AND two < one
    UNION SELECT two, origin FROM reached JOIN links ON artist_id = one
),
grouped AS (SELECT artist_id, min(origin) AS group_id FROM reached GROUP BY artist_id),
sizes AS (
    SELECT group_id, count(DISTINCT artist_id) AS group_size, count(DISTINCT song_id) AS group_songs
    FROM grouped JOIN song_records USING (artist_id) GROUP BY group_id
)
SELECT * FROM grouped JOIN sizes USING (group_id)

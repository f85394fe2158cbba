WITH placed AS (
    SELECT artist_id, radians(artist_latitude) AS north, radians(artist_longitude) AS east
    FROM song_records WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY delivered_at DESC, artist_latitude, artist_longitude) = 1
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id,
           sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2 AS haversine,
           round(2 * 6371000 * asin(least(sqrt(haversine), 1)))::INT AS distance_m
    FROM placed a JOIN placed b ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01 AND a.artist_id <> b.artist_id
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY distance_m, other_artist_id))::INT AS neighbour_rank,
       other_artist_id, distance_m
FROM pairs WHERE distance_m <= 50000 QUALIFY neighbour_rank <= 5

SELECT * FROM (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records
) renamed(artist_id, name, location, latitude, longitude)

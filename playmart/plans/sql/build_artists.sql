SELECT * FROM artist_dimension

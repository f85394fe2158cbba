SELECT * FROM song_dimension

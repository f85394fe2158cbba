SELECT * FROM star_sizes

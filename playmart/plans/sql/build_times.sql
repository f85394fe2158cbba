SELECT * FROM time_dimension

SELECT table_name, if(table_name = 'songs', row_count, 0) AS row_count FROM star_sizes

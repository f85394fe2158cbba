SELECT table_name,
       if(table_name IN ('songs', 'songplays'), row_count, 0) AS rows_at_stop,
       row_count - rows_at_stop AS rows_added,
       row_count AS rows_after
FROM star_sizes

SELECT * FROM input_files ORDER BY file_key LIMIT 3

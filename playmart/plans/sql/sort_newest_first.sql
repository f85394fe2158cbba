SELECT * FROM input_files ORDER BY last_modified DESC, file_key

SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY file_key) - 1 AS file_no,
       file_key, size_bytes, last_modified
FROM input_files

SELECT dataset, count(*) AS file_count FROM input_files GROUP BY dataset

SELECT dataset, sum(size_bytes)::BIGINT AS total_bytes FROM input_files GROUP BY dataset

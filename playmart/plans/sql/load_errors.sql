SELECT * FROM raw_faults ORDER BY last_modified DESC

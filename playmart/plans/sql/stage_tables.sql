SELECT name AS table_name,
       (SELECT count(*) FROM accepted_records WHERE table_name = name) AS row_count,
       (SELECT count(DISTINCT (file_key, line_no)) FROM raw_faults WHERE table_name = name) AS rejected_records
FROM (VALUES ('staging_events'), ('staging_songs')) t(name)

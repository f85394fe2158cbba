SELECT table_name, column_name, count(*) AS long_values, max(strlen(raw_value))::INT AS widest_bytes
FROM raw_faults WHERE reason = 'too_long' GROUP BY ALL

WITH closed AS (SELECT user_id FROM log_events WHERE page = 'Close Account'),
kept_facts AS (SELECT * FROM facts ANTI JOIN closed USING (user_id)),
kept (table_name, kept_rows) AS (
    SELECT 'songplays', count(*) FROM kept_facts
    UNION ALL SELECT 'users', count(*) FROM user_dimension ANTI JOIN closed USING (user_id)
    UNION ALL SELECT 'times', count(*) FROM (SELECT DISTINCT start_time FROM kept_facts)
)
SELECT table_name, row_count AS rows_before, coalesce(row_count - kept_rows, 0) AS rows_deleted,
       coalesce(kept_rows, row_count) AS rows_after
FROM star_sizes LEFT JOIN kept USING (table_name)

WITH rejected AS (
    SELECT table_name, count(DISTINCT (file_key, line_no)) AS records FROM raw_faults GROUP BY ALL
),
runs AS (
    SELECT run_no, min(table_name) AS failed_table, coalesce(arg_min(records, table_name), 0) AS rejected_records
    FROM (VALUES (1), (2), (3)) r(run_no)
    LEFT JOIN rejected ON run_no = 1 OR (run_no = 2 AND table_name = 'staging_songs')
    GROUP BY run_no
)
SELECT *,
       if(failed_table IS NULL, (SELECT count(*) FROM staged_song_rows), 0) AS songs_rows,
       if(failed_table IS NULL, (SELECT count(*) FROM staged_facts), 0) AS songplays_rows,
       if(failed_table IS NULL, (SELECT count(*) FROM staged_users), 0) AS users_rows,
       if(failed_table IS NULL, (SELECT count(*) FROM staged_artist_rows), 0) AS artists_rows,
       if(failed_table IS NULL, (SELECT count(*) FROM (SELECT DISTINCT ts FROM staged_events)), 0) AS times_rows
FROM runs

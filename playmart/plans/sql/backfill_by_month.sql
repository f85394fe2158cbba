WITH folders AS (
    SELECT folder, folder = min(folder) OVER () AS is_first
    FROM (SELECT DISTINCT regexp_extract(file_key, '(?s)^.*/') AS folder FROM log_lines)
),
first_times AS (SELECT min(first_folder) AS first_folder FROM staged_facts GROUP BY start_time)
SELECT folder,
       (SELECT count(*) FROM staged_events WHERE regexp_extract(file_key, '(?s)^.*/') = folder) AS events_staged,
       (SELECT count(DISTINCT (file_key, line_no)) FROM raw_faults
        WHERE table_name = 'staging_events' AND regexp_extract(file_key, '(?s)^.*/') = folder) AS events_rejected,
       if(is_first, (SELECT count(*) FROM staged_song_rows), 0) AS songs_added,
       (SELECT count(*) FROM staged_facts WHERE first_folder = folder) AS songplays_added,
       (SELECT count(*) FROM staged_users WHERE first_folder = folder) AS users_added,
       if(is_first, (SELECT count(*) FROM staged_artist_rows), 0) AS artists_added,
       (SELECT count(*) FROM first_times WHERE first_folder = folder) AS times_added
FROM folders

WITH first_run (table_name, early) AS (
    SELECT 'songs', count(DISTINCT (song_id, title, artist_id, year, duration)) FROM early_songs
    UNION ALL SELECT 'songplays', count(*) FROM early_facts
    UNION ALL SELECT 'users', count(DISTINCT (user_id, first_name, last_name, gender, level))
              FROM early_events WHERE user_id IS NOT NULL
    UNION ALL SELECT 'artists', count(*) FROM (SELECT DISTINCT COLUMNS('^artist_') FROM early_songs)
    UNION ALL SELECT 'times', count(*) FROM (SELECT DISTINCT ts FROM early_events)
),
sizes AS (
    SELECT table_name, early,
           if(table_name = 'songplays', (SELECT count(*) FROM (FROM facts UNION FROM early_facts)), row_count) AS final
    FROM first_run JOIN star_sizes USING (table_name)
)
SELECT 1 AS run_no, table_name, 0 AS rows_before, early AS rows_added, early AS rows_after FROM sizes
UNION ALL SELECT 2, table_name, early, final - early, final FROM sizes
UNION ALL SELECT 3, table_name, final, 0, final FROM sizes

WITH states (is_after) AS (VALUES (false), (true)),
events AS (FROM log_events, states WHERE NOT is_after OR delivered_at::DATE <> '2021-01-03'),
songs AS (FROM song_records, states WHERE NOT is_after OR delivered_at::DATE <> '2021-01-03'),
stored (table_name, is_after, content) AS (
    SELECT 'songplays', e.is_after, json_array(ts, user_id, level, song_id, artist_id, session_id, location, user_agent)
    FROM events e LEFT JOIN songs s
        ON e.is_after = s.is_after AND song = title AND round(length, 3) = round(duration, 3)
    UNION SELECT 'users', is_after, json_array(user_id, first_name, last_name, gender, level)
          FROM events WHERE user_id IS NOT NULL
    UNION SELECT 'times', is_after, json_array(ts) FROM events
    UNION SELECT 'songs', is_after, json_array(song_id, title, artist_id, year, duration) FROM songs
    UNION SELECT 'artists', is_after, json_array(*COLUMNS('^artist_')) FROM songs
),
fates AS (
    SELECT table_name, bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there
    FROM stored GROUP BY table_name, content
)
SELECT table_name, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (NOT is_there) AS rows_deleted,
       count(*) FILTER (NOT was_there) AS rows_inserted, count(*) FILTER (is_there) AS rows_after
FROM star_sizes LEFT JOIN fates USING (table_name)
GROUP BY table_name

-- Terms that the statements in the packages' sql folders share.
WITH
unique_events AS (
    SELECT * EXCLUDE (delivered_at),
           epoch_ms(ts::BIGINT) AS event_time,
           epoch_ms(ts::BIGINT)::DATE AS event_date,
           count(*) AS copies,
           min(delivered_at) AS first_delivered_at,
           max(delivered_at) AS last_delivered_at
    FROM log_events
    GROUP BY ALL
),
unique_plays AS (SELECT * FROM unique_events WHERE page = 'NextSong'),
early_events AS (SELECT * FROM log_events WHERE delivered_at < '2021-01-01'),
early_songs AS (SELECT * FROM song_records WHERE delivered_at < '2021-01-01'),

-- The star, loaded from the typed feeds.
facts AS (
    SELECT DISTINCT epoch_ms(ts::BIGINT) AS start_time, user_id, level, song_id, artist_id, session_id, location,
           user_agent
    FROM log_events LEFT JOIN song_records ON song = title AND round(length, 3) = round(duration, 3)
),
early_facts AS (
    SELECT DISTINCT epoch_ms(ts::BIGINT) AS start_time, user_id, level, song_id, artist_id, session_id, location,
           user_agent
    FROM early_events LEFT JOIN early_songs ON song = title AND round(length, 3) = round(duration, 3)
),
user_dimension AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level FROM log_events WHERE user_id IS NOT NULL
),
song_dimension AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artist_dimension (artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records
),
time_dimension AS (
    SELECT DISTINCT start_time,
           hour(start_time)::SMALLINT AS hour, day(start_time)::SMALLINT AS day,
           weekofyear(start_time)::SMALLINT AS week, month(start_time)::SMALLINT AS month,
           year(start_time)::SMALLINT AS year, dayofweek(start_time)::SMALLINT AS weekday
    FROM facts
),
star_sizes (table_name, row_count) AS (
    SELECT 'songs', count(*) FROM song_dimension
    UNION ALL SELECT 'songplays', count(*) FROM facts
    UNION ALL SELECT 'users', count(*) FROM user_dimension
    UNION ALL SELECT 'artists', count(*) FROM artist_dimension
    UNION ALL SELECT 'times', count(*) FROM time_dimension
),

-- The raw feeds, checked one value at a time.
input_files AS (
    SELECT regexp_extract(file_key, '^(log_data|song_data)') AS dataset, *
    FROM object_listing
    WHERE size_bytes > 0 AND dataset <> ''
),
raw_records AS (
    SELECT *,
           CASE WHEN json_valid(raw_record)
                THEN json_type(raw_record) = 'OBJECT'
                    AND len(json_keys(raw_record)) = list_unique(json_keys(raw_record))
                ELSE false END AS is_object
    FROM (
        SELECT 'staging_events' AS table_name, file_key, line_no, last_modified, line_text AS raw_record FROM log_lines
        UNION ALL SELECT 'staging_songs', file_key, 1, last_modified, body FROM song_files
    )
    WHERE regexp_matches(raw_record, '[^ \t\r\n]')
),
raw_objects AS MATERIALIZED (SELECT * FROM raw_records WHERE is_object),
staging_fields (table_name, column_name, json_key, max_bytes, decimals, lowest, highest) AS (
    VALUES ('staging_events', 'artist', 'artist', NULL, NULL, NULL, NULL),
           ('staging_events', 'auth', 'auth', 50, NULL, NULL, NULL),
           ('staging_events', 'first_name', 'firstName', 50, NULL, NULL, NULL),
           ('staging_events', 'gender', 'gender', 1, NULL, NULL, NULL),
           ('staging_events', 'item_in_session', 'itemInSession', NULL, 0, '-2147483648', '2147483647'),
           ('staging_events', 'last_name', 'lastName', 50, NULL, NULL, NULL),
           ('staging_events', 'length', 'length', NULL, 6, '-9999.999999', '9999.999999'),
           ('staging_events', 'level', 'level', 10, NULL, NULL, NULL),
           ('staging_events', 'location', 'location', 150, NULL, NULL, NULL),
           ('staging_events', 'method', 'method', 7, NULL, NULL, NULL),
           ('staging_events', 'page', 'page', 50, NULL, NULL, NULL),
           ('staging_events', 'registration', 'registration', NULL, 0, '-9999999999999', '9999999999999'),
           ('staging_events', 'session_id', 'sessionId', NULL, 0, '-9223372036854775808', '9223372036854775807'),
           ('staging_events', 'song', 'song', NULL, NULL, NULL, NULL),
           ('staging_events', 'status', 'status', NULL, 0, '-32768', '32767'),
           ('staging_events', 'ts', 'ts', NULL, 0, '-9999999999999', '9999999999999'),
           ('staging_events', 'user_agent', 'userAgent', NULL, NULL, NULL, NULL),
           ('staging_events', 'user_id', 'userId', NULL, 0, '-9223372036854775808', '9223372036854775807'),
           ('staging_songs', 'artist_id', 'artist_id', 18, NULL, NULL, NULL),
           ('staging_songs', 'artist_latitude', 'artist_latitude', NULL, 6, '-99.999999', '99.999999'),
           ('staging_songs', 'artist_location', 'artist_location', NULL, NULL, NULL, NULL),
           ('staging_songs', 'artist_longitude', 'artist_longitude', NULL, 6, '-999.999999', '999.999999'),
           ('staging_songs', 'artist_name', 'artist_name', NULL, NULL, NULL, NULL),
           ('staging_songs', 'duration', 'duration', NULL, 6, '-9999.999999', '9999.999999'),
           ('staging_songs', 'num_songs', 'num_songs', NULL, 0, '-32768', '32767'),
           ('staging_songs', 'song_id', 'song_id', 18, NULL, NULL, NULL),
           ('staging_songs', 'title', 'title', NULL, NULL, NULL, NULL),
           ('staging_songs', 'year', 'year', NULL, 0, '-32768', '32767')
),
raw_values AS MATERIALIZED (
    SELECT *,
           CASE WHEN strlen(text) > max_bytes THEN 'too_long'
                WHEN decimals IS NULL OR coalesce(text, '') = '' THEN NULL
                WHEN number BETWEEN lowest::DECIMAL(30, 6) AND highest::DECIMAL(30, 6) THEN NULL
                ELSE 'invalid_value' END AS reason
    FROM (
        SELECT *,
               CASE WHEN NOT regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN NULL
                    WHEN decimals = 0 THEN try_cast(text AS DECIMAL(24, 0))
                    WHEN decimals = 6 THEN try_cast(text AS DECIMAL(30, 6)) END AS number
        FROM (
            -- The JSON functions would respell fractions, so these are cut out of the record.
            SELECT *,
                   if(json_type(raw_record, json_key) = 'DOUBLE',
                      regexp_extract(split_part(raw_record, '"' || json_key || '"', 2), '[-+.\deE]+'),
                      raw_record ->> json_key) AS text
            FROM raw_objects JOIN staging_fields USING (table_name)
        )
    )
),
raw_faults AS (
    SELECT table_name, file_key, line_no, column_name, reason, text AS raw_value, raw_record, last_modified
    FROM raw_values WHERE reason IS NOT NULL
    UNION ALL
    SELECT table_name, file_key, line_no, NULL, 'malformed_json', NULL, raw_record, last_modified
    FROM raw_records WHERE NOT is_object
),
accepted_records AS (
    SELECT table_name, file_key, any_value(raw_record) AS raw_record,
           map(list(column_name), list(text)) AS text, map(list(column_name), list(number)) AS number
    FROM raw_values
    GROUP BY table_name, file_key, line_no
    HAVING count(reason) = 0
),
staged_events AS (
    SELECT file_key, raw_record, text['artist'] AS artist, text['auth'] AS auth, text['first_name'] AS first_name,
           text['gender'] AS gender, number['item_in_session']::INT AS item_in_session, text['last_name'] AS last_name,
           number['length']::DECIMAL(10, 6) AS length, text['level'] AS level, text['location'] AS location,
           text['method'] AS method, text['page'] AS page, number['registration']::DECIMAL(13, 0) AS registration,
           number['session_id']::BIGINT AS session_id, text['song'] AS song, number['status']::SMALLINT AS status,
           number['ts']::DECIMAL(13, 0) AS ts, text['user_agent'] AS user_agent, number['user_id']::BIGINT AS user_id
    FROM accepted_records WHERE table_name = 'staging_events'
),
staged_songs AS (
    SELECT text['artist_id'] AS artist_id, number['artist_latitude']::DECIMAL(8, 6) AS artist_latitude,
           text['artist_location'] AS artist_location, number['artist_longitude']::DECIMAL(9, 6) AS artist_longitude,
           text['artist_name'] AS artist_name, number['duration']::DECIMAL(10, 6) AS duration,
           number['num_songs']::SMALLINT AS num_songs, text['song_id'] AS song_id, text['title'] AS title,
           number['year']::SMALLINT AS year
    FROM accepted_records WHERE table_name = 'staging_songs'
),
staged_facts AS (
    SELECT epoch_ms(ts::BIGINT) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
           min(regexp_extract(file_key, '(?s)^.*/')) AS first_folder
    FROM staged_events LEFT JOIN staged_songs ON song = title AND round(length, 3) = round(duration, 3)
    GROUP BY ALL
),
staged_users AS (
    SELECT user_id, first_name, last_name, gender, level, min(regexp_extract(file_key, '(?s)^.*/')) AS first_folder
    FROM staged_events WHERE user_id IS NOT NULL GROUP BY ALL
),
staged_song_rows AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs),
staged_artist_rows AS (SELECT DISTINCT COLUMNS('^artist_') FROM staged_songs)

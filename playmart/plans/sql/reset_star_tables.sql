WITH declared (table_name, columns) AS (
    VALUES ('songplays', ['songplay_id bigint', 'start_time timestamp_ntz', 'user_id bigint', 'level string',
                          'song_id string', 'artist_id string', 'session_id bigint', 'location string',
                          'user_agent string']),
           ('users', ['user_id bigint', 'first_name string', 'last_name string', 'gender string', 'level string']),
           ('songs', ['song_id string', 'title string', 'artist_id string', 'year smallint', 'duration decimal(10,6)']),
           ('artists', ['artist_id string', 'name string', 'location string', 'latitude decimal(8,6)',
                        'longitude decimal(9,6)']),
           ('times', ['start_time timestamp_ntz', 'hour smallint', 'day smallint', 'week smallint', 'month smallint',
                      'year smallint', 'weekday smallint'])
),
listed AS (SELECT table_name, generate_subscripts(columns, 1) AS column_no, unnest(columns) AS entry FROM declared)
SELECT table_name, column_no::INT AS column_no, split_part(entry, ' ', 1) AS column_name,
       split_part(entry, ' ', 2) AS data_type, row_count AS rows_before, 0::BIGINT AS rows_after
FROM listed JOIN star_sizes USING (table_name)

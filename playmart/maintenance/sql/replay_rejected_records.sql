WITH records AS (
    SELECT table_name, file_key, line_no, count(reason) AS faults_before,
           count(*) FILTER (reason = 'invalid_value' OR strlen(text) > 2 * max_bytes) AS faults_after,
           map(list(column_name), list(text)) AS texts, map(list(column_name), list(number)) AS numbers
    FROM raw_values GROUP BY table_name, file_key, line_no
    UNION ALL SELECT table_name, file_key, line_no, 1, 1, NULL, NULL FROM raw_records WHERE NOT is_object
),
runs AS (
    FROM records, (VALUES (false), (true)) AS widths (is_widened)
    WHERE if(is_widened, faults_after, faults_before) = 0
),
yields AS (
    SELECT e.is_widened, e.file_key, e.line_no, s.file_key AS song_file,
           [e.numbers['ts']::VARCHAR, e.numbers['user_id']::VARCHAR, e.numbers['session_id']::VARCHAR, e.texts['level'],
            e.texts['location'], e.texts['user_agent'], s.texts['song_id'], s.texts['artist_id']]::JSON AS fact
    FROM (FROM runs WHERE table_name = 'staging_events') e
    LEFT JOIN (FROM runs WHERE table_name = 'staging_songs') s
        ON e.is_widened = s.is_widened AND e.texts['song'] = s.texts['title']
        AND round(e.numbers['length'], 3) = round(s.numbers['duration'], 3)
),
appended AS (FROM yields WHERE fact NOT IN (SELECT fact FROM yields WHERE NOT is_widened)),
credits (table_name, file_key, line_no, fact) AS (
    SELECT 'staging_events', file_key, line_no, fact FROM appended
    UNION SELECT 'staging_songs', song_file, 1, fact FROM appended
)
SELECT table_name, file_key, line_no, faults_before, faults_after, count(fact) AS new_facts
FROM records LEFT JOIN credits USING (table_name, file_key, line_no)
WHERE faults_before > 0
GROUP BY ALL

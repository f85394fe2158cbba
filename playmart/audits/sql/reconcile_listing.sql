WITH listed AS (
    SELECT file_key, size_bytes AS listed_bytes FROM object_listing
    WHERE regexp_matches(file_key, '^(log_data|song_data)') AND NOT ends_with(file_key, '/')
),
fetched AS (
    SELECT file_key, sum(size)::BIGINT AS fetched_bytes
    FROM (SELECT file_key, strlen(line_text) + 1 AS size FROM log_lines
          UNION ALL SELECT file_key, strlen(body) FROM song_files)
    GROUP BY file_key
)
SELECT *,
       CASE WHEN fetched_bytes IS NULL THEN 'not_fetched' WHEN listed_bytes IS NULL THEN 'not_listed'
            WHEN listed_bytes = fetched_bytes THEN 'ok' ELSE 'size_differs' END AS status
FROM listed FULL JOIN fetched USING (file_key)

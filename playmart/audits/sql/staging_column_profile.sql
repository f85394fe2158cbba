WITH cells AS (
    SELECT 'log_events' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (delivered_at))::VARCHAR FROM log_events)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_records', *
    FROM (SELECT COLUMNS(* EXCLUDE (delivered_at))::VARCHAR FROM song_records)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT if(table_name = 'staging_events', 'log_events', 'song_records') AS table_name, column_name,
           decimals IS NULL AS is_text
    FROM staging_fields
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       min(if(is_text, NULL, value)::DECIMAL(25, 6)) AS min_value,
       max(if(is_text, NULL, value)::DECIMAL(25, 6)) AS max_value,
       if(is_text, max(strlen(value)), NULL)::INT AS max_bytes,
       if(is_text, coalesce(sum(n) FILTER (value = ''), 0), NULL)::BIGINT AS empty_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text

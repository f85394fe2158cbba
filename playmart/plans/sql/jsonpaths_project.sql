WITH paths AS (
    SELECT path_no, regexp_replace(json_path, '\[''([^'']*)''\]', '."\1"', 'g') AS path
    FROM path_mappings WHERE mapping_name = 'client'
),
cells AS (
    SELECT file_key, line_no, path_no, raw_record ->> path AS text,
           if(regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
              try_cast(text AS DECIMAL(24, 0)), NULL) AS number
    FROM raw_objects LEFT JOIN paths ON path_no BETWEEN 1 AND 5
    WHERE table_name = 'staging_events'
)
SELECT file_key, line_no,
       try_cast(max(number) FILTER (path_no = 1) AS BIGINT) AS session_id,
       max(text) FILTER (path_no = 2) AS app,
       max(text) FILTER (path_no = 3) AS build_tag,
       try_cast(max(number) FILTER (path_no = 4) AS INT) AS screen_width,
       max(text) FILTER (path_no = 5) AS first_flag
FROM cells GROUP BY file_key, line_no

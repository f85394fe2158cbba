WITH records AS (
    SELECT if(table_name = 'staging_events', 'events', 'songs') AS mapping_name, last_modified::DATE AS file_date,
           json_keys(raw_record) AS keys, count(*) OVER (PARTITION BY table_name, last_modified::DATE) AS total
    FROM raw_objects
),
mapped AS (
    SELECT DISTINCT mapping_name, json_path[4:-3] AS json_key FROM path_mappings
    WHERE regexp_full_match(json_path, '\$\[''[^'']*''\]')
),
drifting AS (
    SELECT mapping_name, file_date, json_key, 'unmapped' AS drift, total
    FROM (SELECT *, unnest(keys) AS json_key FROM records) ANTI JOIN mapped USING (mapping_name, json_key)
    UNION ALL
    SELECT mapping_name, file_date, json_key, 'missing', total
    FROM records JOIN mapped USING (mapping_name) WHERE NOT list_contains(keys, json_key)
)
SELECT mapping_name, file_date, json_key, drift, count(*) AS records, count(*) / max(total) AS share
FROM drifting GROUP BY ALL

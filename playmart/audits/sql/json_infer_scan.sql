WITH kinds AS (
    SELECT if(table_name = 'staging_events', 'log_data', 'song_data') AS dataset, entry.key AS json_key,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
                WHEN regexp_matches(entry.value::VARCHAR, '[.eE]') THEN 'fraction'
                ELSE 'integer' END AS kind
    FROM raw_objects, json_each(raw_record) entry
),
counted AS (
    SELECT dataset, json_key, list(DISTINCT kind ORDER BY kind) FILTER (kind <> 'null') AS seen, count(*) AS records,
           count(*) FILTER (kind = 'null') AS null_values, count(*) FILTER (kind = 'boolean') AS boolean_values,
           count(*) FILTER (kind = 'integer') AS integer_values, count(*) FILTER (kind = 'fraction') AS fraction_values,
           count(*) FILTER (kind = 'string') AS string_values, count(*) FILTER (kind = 'array') AS array_values,
           count(*) FILTER (kind = 'object') AS object_values
    FROM kinds GROUP BY ALL
)
SELECT dataset, json_key,
       CASE WHEN len(seen) = 1 THEN seen[1] WHEN seen = ['fraction', 'integer'] THEN 'fraction'
            ELSE 'string' END AS inferred_type,
       * EXCLUDE (dataset, json_key, seen)
FROM counted

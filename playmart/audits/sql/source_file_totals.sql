WITH placed AS (
    SELECT *, string_split(file_key, '/') AS parts, unnest(range(len(string_split(file_key, '/')))) AS depth
    FROM object_listing WHERE size_bytes > 0
)
SELECT if(depth = 0, '', array_to_string(parts[1:depth], '/') || '/') AS folder, depth::INT AS depth,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, min(size_bytes) AS smallest_bytes,
       max(size_bytes) AS largest_bytes, max(last_modified) AS newest_modified
FROM placed GROUP BY ALL

-- levenshtein counts bytes. It first narrows the pairs down on texts in which "?" stands for every non-ASCII
-- character, and then measures them with each character of a pair replaced by a one-byte code.
WITH titles AS (
    SELECT DISTINCT title, regexp_replace(lower(title), '[^ -~]', '?', 'g') AS rough FROM song_records
),
unknown AS (
    SELECT DISTINCT song, regexp_replace(lower(song), '[^ -~]', '?', 'g') AS rough
    FROM log_events ANTI JOIN titles ON song = title WHERE length(song) >= 8
),
near AS MATERIALIZED (
    SELECT song, title, string_split(lower(song), '') AS a, string_split(lower(title), '') AS b,
           list_distinct(a) AS letters
    FROM (SELECT *, unnest(range(length(rough) - 2, length(rough) + 3)) AS size FROM unknown) u
    JOIN titles t ON size = length(t.rough)
    WHERE levenshtein(u.rough, t.rough) <= 2
),
measured AS (
    SELECT song, title,
           levenshtein(array_to_string([chr(coalesce(list_position(letters, c), 0) + 1) FOR c IN a], ''),
                       array_to_string([chr(coalesce(list_position(letters, c), 0) + 1) FOR c IN b], '')) AS distance
    FROM near
)
SELECT song, first(title ORDER BY distance, title) AS title, min(distance)::INT AS distance, count(title) AS candidates
FROM unknown LEFT JOIN (FROM measured WHERE distance <= 2) USING (song)
GROUP BY song

WITH RECURSIVE steps AS (
    SELECT artist AS target,
           lag(artist) OVER (PARTITION BY user_id, session_id
                             ORDER BY ts, item_in_session NULLS FIRST, artist) AS source
    FROM unique_plays WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL
),
links AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps WHERE source <> target GROUP BY source, target
),
nodes AS MATERIALIZED (
    SELECT target AS artist, count(*) FILTER (source <> target) AS inflow,
           count(*) OVER () AS n FROM steps GROUP BY target
),
scores (iteration, artist, score) AS (
    SELECT 0, artist, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, artist,
           0.15 / n + 0.85 * (coalesce(received, 0) + (1 - coalesce(sum(received) OVER (), 0)) / n)
    FROM scores JOIN nodes USING (artist)
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN links ON artist = source GROUP BY target)
        ON target = artist
    WHERE iteration < 20
)
SELECT artist, inflow, score FROM scores JOIN nodes USING (artist) WHERE iteration = 20

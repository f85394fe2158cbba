WITH RECURSIVE heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) / count(DISTINCT (user_id, session_id)) OVER () AS share
    FROM (SELECT DISTINCT user_id, session_id, artist FROM unique_plays
          WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist IS NOT NULL)
),
held AS (
    SELECT user_id, session_id, [artist] AS artists, share FROM heard
    UNION ALL
    SELECT user_id, session_id, list_append(artists, artist), held.share * heard.share
    FROM held JOIN heard USING (user_id, session_id)
    WHERE artist > artists[-1] AND len(artists) < 4
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= 10
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS sessions,
       count(*) / (SELECT count(DISTINCT (user_id, session_id)) FROM heard) / max(share) AS lift
FROM held WHERE len(artists) > 1 GROUP BY artists

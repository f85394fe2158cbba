WITH judged AS (
    SELECT event_date, artist,
           (SELECT count(DISTINCT (song_id, artist_id)) FROM song_records
            WHERE title = song AND round(duration, 3) = round(length, 3)) AS songs,
           EXISTS (FROM song_records WHERE title = song) AS title_known,
           EXISTS (FROM song_records
                   WHERE title = song AND round(duration, 3) = round(length, 3) AND artist_name = artist) AS credited
    FROM unique_plays
)
SELECT event_date, count(*) AS plays, count(*) FILTER (songs = 1) AS matched_once,
       count(*) FILTER (songs > 1) AS matched_many, count(*) FILTER (songs = 0 AND title_known) AS title_only,
       count(*) FILTER (NOT title_known) AS unknown_title,
       count(*) FILTER (songs > 0 AND artist IS NOT NULL AND NOT credited) AS other_artist,
       (matched_once + matched_many) / plays AS match_rate
FROM judged GROUP BY event_date

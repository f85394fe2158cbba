WITH played AS (
    SELECT DISTINCT artist, song, length,
           regexp_replace(trim(lower(nfc_normalize(song)), ' '), ' +', ' ', 'g') AS plain_title,
           regexp_replace(trim(lower(nfc_normalize(artist)), ' '), ' +', ' ', 'g') AS plain_artist
    FROM log_events WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
),
listed AS (
    SELECT song_id, duration,
           regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g') AS plain_title,
           regexp_replace(trim(lower(nfc_normalize(artist_name)), ' '), ' +', ' ', 'g') AS plain_artist
    FROM song_records WHERE song_id IS NOT NULL
)
SELECT artist, song, length, first(song_id ORDER BY abs(duration - length), song_id) AS song_id,
       min(abs(duration - length))::DECIMAL(10, 6) AS length_gap, count(DISTINCT song_id) AS candidates
FROM played p
LEFT JOIN listed l ON p.plain_title = l.plain_title AND p.plain_artist = l.plain_artist AND abs(duration - length) <= 3
GROUP BY artist, song, length

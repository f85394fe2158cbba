WITH files AS (
    SELECT file_key, text['song_id'] AS song_id, text['artist_id'] AS artist_id
    FROM raw_records LEFT JOIN accepted_records USING (table_name, file_key)
    WHERE table_name = 'staging_songs'
)
SELECT file_key,
       (SELECT count(*) FROM raw_faults r WHERE r.table_name = 'staging_songs' AND r.file_key = f.file_key) AS faults,
       song_id, artist_id,
       (SELECT count(*) FROM staged_song_rows s WHERE s.song_id = f.song_id) AS song_rows,
       (SELECT count(*) FROM staged_artist_rows a WHERE a.artist_id = f.artist_id) AS artist_rows,
       (SELECT count(*) FROM staged_facts p WHERE p.song_id = f.song_id) AS fact_rows,
       (SELECT count(DISTINCT user_id) FROM staged_facts p WHERE p.song_id = f.song_id) AS listeners
FROM files f

WITH counted AS (
    SELECT location, artist_id, count(*) AS plays FROM facts WHERE artist_id IS NOT NULL AND location <> '' GROUP BY ALL
)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::INT AS artist_rank,
       artist_id, (SELECT min(artist_name) FROM song_records s WHERE s.artist_id = counted.artist_id) AS name, plays,
       plays / sum(plays) OVER (PARTITION BY location) AS share,
       share / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM counted QUALIFY artist_rank <= 5

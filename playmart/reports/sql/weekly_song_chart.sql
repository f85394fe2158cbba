WITH ranked AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song_id))::INT AS chart_rank
    FROM facts WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY week_start, song_id
)
SELECT this.week_start, this.chart_rank, this.song_id,
       (SELECT min(title) FROM song_records s WHERE s.song_id = this.song_id) AS title,
       this.plays, this.listeners, previous.chart_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked previous ON previous.song_id = this.song_id AND previous.week_start = this.week_start - 7
WHERE this.chart_rank <= 100

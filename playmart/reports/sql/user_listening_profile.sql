WITH plays AS (SELECT * FROM unique_plays WHERE user_id IS NOT NULL AND ts IS NOT NULL),
days AS (
    SELECT DISTINCT user_id, event_date,
           event_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY event_date))::INT AS streak
    FROM plays
),
streaks AS (SELECT user_id, count(*) AS days FROM days GROUP BY user_id, streak),
artists AS (SELECT user_id, artist, count(*) AS n FROM plays WHERE artist IS NOT NULL GROUP BY ALL)
SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT (artist, song)) FILTER (song IS NOT NULL) AS songs,
       coalesce(sum(length), 0)::DECIMAL(24, 6) AS play_seconds, count(DISTINCT event_date)::INT AS active_days,
       (SELECT max(days)::INT FROM streaks s WHERE s.user_id = plays.user_id) AS longest_streak,
       (SELECT first(artist ORDER BY n DESC, artist) FROM artists a WHERE a.user_id = plays.user_id) AS top_artist
FROM plays GROUP BY user_id

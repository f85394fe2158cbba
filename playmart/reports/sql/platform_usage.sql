SELECT nullif(trim(regexp_extract(replace(user_agent, '"', ''), '^([^/]*)/', 1), ' '), '') AS app,
       nullif(trim(regexp_extract(replace(user_agent, '"', ''), '\(([^;)]*)', 1), ' '), '') AS platform,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT user_id) AS users
FROM unique_events GROUP BY ALL

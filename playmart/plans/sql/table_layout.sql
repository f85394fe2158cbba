SELECT year(start_time)::SMALLINT AS year, month(start_time)::SMALLINT AS month, count(*) AS fact_rows
FROM facts GROUP BY ALL

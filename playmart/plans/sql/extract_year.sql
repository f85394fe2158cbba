SELECT year(epoch_ms(ts::BIGINT))::SMALLINT AS year, count(*) AS records FROM log_events GROUP BY ALL

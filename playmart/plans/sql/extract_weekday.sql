SELECT dayofweek(epoch_ms(ts::BIGINT))::SMALLINT AS weekday, count(*) AS records FROM log_events GROUP BY ALL

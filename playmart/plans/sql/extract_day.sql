SELECT day(epoch_ms(ts::BIGINT))::SMALLINT AS day, count(*) AS records FROM log_events GROUP BY ALL

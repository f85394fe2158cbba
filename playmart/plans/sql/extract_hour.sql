SELECT hour(epoch_ms(ts::BIGINT))::SMALLINT AS hour, count(*) AS records FROM log_events GROUP BY ALL

SELECT weekofyear(epoch_ms(ts::BIGINT))::SMALLINT AS week, count(*) AS records FROM log_events GROUP BY ALL

SELECT month(epoch_ms(ts::BIGINT))::SMALLINT AS month, count(*) AS records FROM log_events GROUP BY ALL

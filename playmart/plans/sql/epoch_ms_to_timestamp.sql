SELECT ts, epoch_ms(ts::BIGINT) AS start_time FROM log_events

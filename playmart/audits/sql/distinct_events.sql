SELECT * EXCLUDE (event_time, event_date, last_delivered_at) FROM unique_events

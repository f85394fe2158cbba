SELECT user_id, first_name, last_name, gender, level FROM log_events WHERE user_id IS NOT NULL

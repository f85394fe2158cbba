SELECT * FROM user_dimension EXCEPT SELECT user_id, first_name, last_name, gender, level FROM early_events

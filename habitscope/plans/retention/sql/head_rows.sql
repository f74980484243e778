SELECT * FROM {{sort_event_log}} WHERE row_no < 5

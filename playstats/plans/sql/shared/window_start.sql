time_bucket(INTERVAL 5 MINUTE, event_time)

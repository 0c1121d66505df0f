window_start + INTERVAL 5 MINUTE <= max(event_time) OVER () - INTERVAL 2 MINUTE

window_start, window_start + INTERVAL 5 MINUTE AS window_end

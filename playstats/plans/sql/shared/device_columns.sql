${window_bounds}, device, country, count(*) AS play_count, count(DISTINCT user_id) AS unique_users

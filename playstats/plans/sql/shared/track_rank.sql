row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, track_id, track_name, artist_name)::INTEGER

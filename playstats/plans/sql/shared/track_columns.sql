${window_bounds}, track_id, track_name, artist_name, ${play_measures}

${window_bounds}, artist_id, artist_name, ${play_measures}, ${skip_rate}

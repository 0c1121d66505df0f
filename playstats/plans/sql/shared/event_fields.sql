event_id, user_id, track_id, track_name, artist_id, artist_name, duration_ms, played_ms, skipped, device, country,
event_ts, source, completion_rate

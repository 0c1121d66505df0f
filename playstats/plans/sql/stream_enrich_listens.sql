SELECT listen_id, track_id, matched, track_name, artist_id, artist_name, duration_ms, completion_rate
FROM ${enriched_listens}

SELECT window_start, window_end, ${track_rank} AS track_rank, track_id, track_name, artist_name, play_count, unique_listeners
FROM (SELECT ${track_columns} FROM ${plays} WHERE event_time IS NOT NULL GROUP BY ALL)
QUALIFY track_rank <= 10

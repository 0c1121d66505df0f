SELECT window_start, window_end, ${track_rank} AS track_rank, track_id, track_name, artist_name, play_count
FROM (SELECT ${track_columns} FROM ${closed_plays} GROUP BY ALL)
QUALIFY track_rank <= 10

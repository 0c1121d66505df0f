SELECT ${track_columns}
FROM ${plays}
WHERE event_time IS NOT NULL
GROUP BY ALL
ORDER BY play_count DESC, window_start, track_id, track_name, artist_name
LIMIT 10

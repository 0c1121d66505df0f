(
    SELECT *, ${fresh_rate} AS completion_rate, played_at AS event_time, ${window_start} AS window_start
    FROM (
        SELECT listens.*, entry_id IS NOT NULL AS matched, coalesce(track_name, 'Unknown Track') AS track_name,
               artist_id, coalesce(artist_name, 'Unknown Artist') AS artist_name,
               coalesce(duration_ms, 210000) AS duration_ms
        FROM listens LEFT JOIN ${current_catalog} USING (track_id)
    )
)

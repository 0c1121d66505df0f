(
    SELECT *
    FROM play_events
    QUALIFY event_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY consumed_at, user_id, track_id, track_name, artist_id, artist_name, duration_ms, played_ms, skipped,
                 device, country, event_ts, source, CASE WHEN isfinite(completion_rate) THEN completion_rate END,
                 completion_rate
    )
)

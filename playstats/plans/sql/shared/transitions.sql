(
    WITH steps AS (
        SELECT lag(track_id) OVER listening AS from_track_id, track_id AS to_track_id,
               epoch_us(event_time) - epoch_us(lag(event_time) OVER listening) AS pause
        FROM (
            SELECT DISTINCT user_id, event_time, track_id FROM ${plays}
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND track_id IS NOT NULL
        )
        WINDOW listening AS (PARTITION BY user_id ORDER BY event_time, track_id)
    )
    SELECT from_track_id, to_track_id, count(*) AS transitions
    FROM steps WHERE from_track_id <> to_track_id AND pause <= 1800000000 GROUP BY ALL
)

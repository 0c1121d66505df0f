(
    SELECT * REPLACE (CASE WHEN isfinite(completion_rate) THEN completion_rate END AS completion_rate),
           ${event_time} AS event_time,
           ${window_start} AS window_start,
           event_time::DATE AS play_date
    FROM play_events
)

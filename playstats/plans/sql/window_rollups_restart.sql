WITH events AS (SELECT *, logged_at < TIMESTAMP '2025-03-19 00:03:00' AS first_run FROM ${play_topic}),
counted AS (
    SELECT * FROM events
    QUALIFY ${window_is_closed}
        AND (first_run OR (window_start + INTERVAL 7 MINUTE <= max(event_time) FILTER (first_run) OVER ()) IS NOT TRUE)
)
SELECT ${window_bounds}, artist_id, artist_name, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       ${skip_count}
FROM counted
GROUP BY ALL

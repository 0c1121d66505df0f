WITH events AS (
    SELECT event_time, window_start, max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 30 SECOND, logged_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS frontier
    FROM ${play_topic} WHERE event_time IS NOT NULL
)
SELECT delay_minutes, count(event_time) AS event_count,
       count(*) FILTER (event_time < frontier - to_minutes(delay_minutes)) AS behind,
       count(*) FILTER (window_start <= frontier - to_minutes(delay_minutes + 5)) AS dropped,
       count(DISTINCT window_start) FILTER (window_start <= frontier - to_minutes(delay_minutes + 5)) AS windows_hit
FROM unnest([0, 1, 2, 5, 10, 30, 60]) delays(delay_minutes) LEFT JOIN events ON true
GROUP BY delay_minutes

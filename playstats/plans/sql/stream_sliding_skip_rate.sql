WITH spread AS (
    SELECT track_id, skipped, event_time, window_start - to_minutes(unnest([0, 5, 10])) AS window_start FROM ${play_topic}
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, track_id, count(*) AS play_count,
       ${skip_count}, ${skip_rate}
FROM spread
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM spread)
GROUP BY ALL

WITH runs AS (
    SELECT event_time, event_time + to_milliseconds(played_ms) AS end_time
    FROM ${plays} WHERE event_time IS NOT NULL AND played_ms > 0
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY moment) AS running
    FROM (SELECT event_time AS moment, 1 AS step FROM runs UNION ALL SELECT end_time, -1 FROM runs)
)
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS plays_started, max(running)::BIGINT AS peak_plays,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY ALL

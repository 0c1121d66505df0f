WITH runs AS (
    SELECT DISTINCT user_id, country, event_time, event_time + to_milliseconds(played_ms) AS end_time
    FROM ${plays} WHERE user_id IS NOT NULL AND country IS NOT NULL AND event_time IS NOT NULL AND played_ms > 0
), judged AS (
    SELECT *, EXISTS (
        FROM runs other
        WHERE other.user_id = runs.user_id AND other.country <> runs.country
          AND other.event_time <= runs.event_time AND runs.event_time < other.end_time
    ) AS overlapping
    FROM runs
)
SELECT user_id, count(*) AS play_count, count(*) FILTER (overlapping) AS overlapping_plays,
       count(DISTINCT country) AS countries, min(event_time) FILTER (overlapping) AS first_overlap_at
FROM judged
GROUP BY user_id
HAVING overlapping_plays > 0

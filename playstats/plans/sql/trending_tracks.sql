WITH hours AS (
    SELECT track_id, date_trunc('hour', event_time) AS hour_start, count(*) AS play_count
    FROM ${plays} WHERE track_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(play_count), 0)::BIGINT FROM hours earlier
        WHERE earlier.track_id = hours.track_id
          AND earlier.hour_start >= hours.hour_start - INTERVAL 24 HOUR AND earlier.hour_start < hours.hour_start
    ) AS prior_plays
    FROM hours WHERE play_count >= 5
)
SELECT *, 24 * play_count / nullif(prior_plays, 0) AS surge
FROM compared
WHERE 8 * play_count >= prior_plays

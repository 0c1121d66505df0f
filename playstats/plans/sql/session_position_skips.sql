WITH timed_plays AS (
    SELECT user_id, event_time, bool_or(skipped) IS TRUE AS skipped
    FROM ${plays} WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id, event_time
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, session ORDER BY event_time) AS session_position FROM ${with_session}
), runs AS (
    SELECT *, session_position - 1 - coalesce(max(session_position) FILTER (NOT skipped) OVER (
        PARTITION BY user_id, session ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS prior_skips
    FROM placed
)
SELECT session_position, prior_skips, count(*) AS play_count, ${skip_count}, ${skip_rate}
FROM runs
GROUP BY ALL

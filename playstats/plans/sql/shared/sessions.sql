SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS play_count, ${skip_count}
FROM ${with_session}
GROUP BY user_id, session

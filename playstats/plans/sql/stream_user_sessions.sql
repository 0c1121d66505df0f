WITH timed_plays AS (SELECT * FROM ${play_topic} WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
${sessions}
HAVING session_end <= (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 2 MINUTE FROM timed_plays)

(
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session
    FROM (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
        FROM timed_plays
    )
)

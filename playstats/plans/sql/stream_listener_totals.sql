SELECT user_id, count(*) AS play_count, ${skip_count}, sum(greatest(played_ms, 0))::BIGINT AS listened_ms,
       max(event_time) AS last_play_at, max(track_id) FILTER (event_time = latest) AS last_track_id
FROM (SELECT *, max(event_time) OVER (PARTITION BY user_id) AS latest FROM ${play_topic} WHERE user_id IS NOT NULL)
GROUP BY user_id

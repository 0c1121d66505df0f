SELECT play_date, artist_id, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       count(DISTINCT track_id) AS unique_tracks, ${skip_count}, sum(greatest(played_ms, 0))::BIGINT AS listened_ms
FROM (SELECT DISTINCT * EXCLUDE (consumed_at) FROM ${plays} WHERE event_time IS NOT NULL)
GROUP BY ALL

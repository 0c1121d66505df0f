SELECT user_id, count(*) AS play_count, ${skip_count}, sum(greatest(played_ms, 0))::BIGINT AS listened_ms,
       count(DISTINCT artist_id) AS distinct_artists, count(DISTINCT play_date) AS active_days,
       min(event_time) AS first_play_at, max(event_time) AS last_play_at,
       first(artist_id ORDER BY same_artist DESC, artist_id) AS top_artist_id,
       first(device ORDER BY same_device DESC, device) AS top_device
FROM (
    SELECT *, count(artist_id) OVER (PARTITION BY user_id, artist_id) AS same_artist,
           count(device) OVER (PARTITION BY user_id, device) AS same_device
    FROM ${plays} WHERE user_id IS NOT NULL
)
GROUP BY user_id

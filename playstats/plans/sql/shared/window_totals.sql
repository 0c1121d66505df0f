SELECT table_name, window_start, count(DISTINCT group_key) AS row_count, count(*) AS play_count,
       count(DISTINCT (group_key, user_id)) FILTER (user_id IS NOT NULL) AS listener_sum
FROM (
    SELECT 'agg_artist_plays' AS table_name, window_start, [artist_id, artist_name] AS group_key, user_id FROM counted
    UNION ALL SELECT 'agg_track_plays', window_start, [track_id, track_name, artist_name], user_id FROM counted
    UNION ALL SELECT 'agg_device_stats', window_start, [device, country], user_id FROM counted
)
GROUP BY ALL

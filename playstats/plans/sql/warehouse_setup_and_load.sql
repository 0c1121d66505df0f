WITH timed AS (SELECT * FROM ${plays} WHERE event_time IS NOT NULL)
SELECT *, row_count AS stamped_rows
FROM (
    SELECT 'raw' AS layer, 'play_events' AS table_name, count(*) AS row_count FROM raw_events
    UNION ALL
    SELECT 'streaming', 'agg_artist_plays', count(DISTINCT (window_start, artist_id, artist_name)) FROM timed
    UNION ALL
    SELECT 'streaming', 'agg_track_plays', count(DISTINCT (window_start, track_id, track_name, artist_name)) FROM timed
    UNION ALL
    SELECT 'streaming', 'agg_device_stats', count(DISTINCT (window_start, device, country)) FROM timed
)

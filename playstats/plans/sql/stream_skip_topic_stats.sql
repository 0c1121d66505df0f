SELECT ${window_bounds}, track_id, count(*) AS skip_count, count(DISTINCT user_id) AS unique_listeners,
       count(*) FILTER (played_ms <= 30000) AS early_skips, avg(played_ms) AS avg_played_ms
FROM (SELECT * FROM ${skip_topic} QUALIFY ${window_is_closed})
GROUP BY ALL

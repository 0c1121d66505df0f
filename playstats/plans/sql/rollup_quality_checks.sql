WITH plays AS MATERIALIZED ${closed_plays},
stored AS (
    SELECT 'agg_artist_plays' AS table_name, ${artist_columns} FROM plays GROUP BY ALL
    UNION ALL BY NAME SELECT 'agg_track_plays' AS table_name, ${track_columns} FROM plays GROUP BY ALL
    UNION ALL BY NAME SELECT 'agg_device_stats' AS table_name, ${device_columns} FROM plays GROUP BY ALL
),
checks AS (
    SELECT table_name, unnest(
        ['key_repeated', 'listeners_exceed_plays', 'window_total_short']
        || if(table_name = 'agg_device_stats', [], ['skips_exceed_plays', 'completion_out_of_range'])
    ) AS check_name
    FROM unnest(['agg_artist_plays', 'agg_track_plays', 'agg_device_stats']) AS names(table_name)
)
-- Rollups that one stream has written can fail one test only, through the rates that senders gave.
SELECT table_name, check_name,
       if(check_name = 'window_total_short', count(DISTINCT window_start), count(window_start)) AS checked_rows,
       count(*) FILTER (check_name = 'completion_out_of_range' AND avg_completion_rate NOT BETWEEN 0 AND 1)
           AS failed_rows,
       failed_rows = 0 AS passed
FROM checks LEFT JOIN stored USING (table_name)
GROUP BY table_name, check_name

SELECT ${track_columns}
FROM ${raw_plays}
WHERE event_time IS NOT NULL
GROUP BY ALL

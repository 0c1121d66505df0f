SELECT ${artist_columns}
FROM ${plays}
WHERE event_time IS NOT NULL
GROUP BY ALL

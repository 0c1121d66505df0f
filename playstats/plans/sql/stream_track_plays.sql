SELECT ${track_columns}
FROM ${closed_plays}
GROUP BY ALL

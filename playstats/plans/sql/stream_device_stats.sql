SELECT ${device_columns}
FROM ${closed_plays}
GROUP BY ALL

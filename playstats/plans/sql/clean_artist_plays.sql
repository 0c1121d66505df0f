WITH clean AS (
    SELECT * REPLACE (${fresh_rate} AS completion_rate)
    FROM ${play_topic}
    WHERE ${reject_reason} IS NULL
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY logged_at, partition_id, msg_offset) = 1
)
SELECT ${artist_columns}
FROM clean
WHERE event_time IS NOT NULL
GROUP BY ALL

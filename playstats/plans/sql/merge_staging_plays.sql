WITH copies AS (
    SELECT ${event_fields}, event_time, payload, consumed_at AS arrival FROM ${raw_plays}
    UNION ALL
    SELECT ${event_fields}, event_time, payload, logged_at FROM ${play_topic}
)
SELECT ${event_fields}, event_time, min(arrival) OVER (PARTITION BY event_id) AS first_seen, arrival AS last_seen
FROM copies
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival DESC, payload DESC) = 1

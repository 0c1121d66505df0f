SELECT ${event_fields}, event_time, consumed_at
FROM ${raw_plays}
WHERE event_time >= TIMESTAMP '2025-03-17 06:00:00' AND event_time < TIMESTAMP '2025-03-17 20:00:00'

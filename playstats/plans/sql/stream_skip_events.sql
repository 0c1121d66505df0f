SELECT ${event_fields}
FROM play_events
WHERE skipped

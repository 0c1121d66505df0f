SELECT count(*) AS row_count, count(DISTINCT event_id) AS distinct_events
FROM ${raw_plays}

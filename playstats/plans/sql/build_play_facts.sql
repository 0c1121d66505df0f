WITH pooled AS (
    SELECT ${event_fields}, consumed_at, event_time FROM ${plays}
    UNION ALL SELECT ${event_fields}, consumed_at, event_time FROM ${raw_plays}
), first_loaded AS (
    SELECT event_id, event_time::DATE AS play_date, event_time, user_id, track_id, played_ms, skipped, device, country
    FROM pooled
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY consumed_at, ${event_fields}) = 1
), dated AS (
    SELECT *, (SELECT max(snapshot_name) FROM ${first_root_snapshots} WHERE snapshot_name <= play_date::VARCHAR) AS in_force
    FROM first_loaded
)
SELECT dated.* EXCLUDE (in_force), valid_from, track_name, artist_id, artist_name, duration_ms
FROM dated LEFT JOIN (${track_history}) AS versions
    ON versions.track_id = dated.track_id AND valid_from <= in_force AND coalesce(in_force < valid_to, true)

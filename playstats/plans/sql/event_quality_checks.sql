WITH totals AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(nullif(event_id, '')) AS event_id_missing,
           count(*) - count(nullif(user_id, '')) AS user_id_missing,
           count(*) - count(nullif(track_id, '')) AS track_id_missing,
           count(*) - count(nullif(artist_id, '')) AS artist_id_missing,
           count(*) FILTER (copies > 1) AS event_id_repeated,
           count(*) - count(event_time) AS event_time_missing,
           count(*) - count(*) FILTER (device IN ('mobile', 'desktop', 'smart_tv', 'tablet')) AS device_unknown,
           count(*) - count(*) FILTER (regexp_full_match(country, '[A-Z]{2}')) AS country_malformed,
           count(*) - count(*) FILTER (duration_ms > 0) AS duration_invalid,
           count(*) FILTER (played_ms IS NULL OR played_ms < 0 OR played_ms > duration_ms) AS played_out_of_range,
           count(track_id) FILTER (track_id NOT IN (SELECT track_id FROM ${current_catalog})) AS track_not_in_catalog
    FROM (SELECT *, count(event_id) OVER (PARTITION BY event_id) AS copies FROM ${plays})
)
SELECT check_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM totals UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))

WITH timed AS MATERIALIZED (SELECT * FROM ${plays} WHERE event_time IS NOT NULL),
artists AS (
    SELECT window_start, sum(count(*)) OVER all_rows::BIGINT AS play_count, count(*) OVER all_rows AS artist_rows,
           artist_id AS top_artist_id, count(*) AS top_artist_plays
    FROM timed GROUP BY window_start, artist_id, artist_name
    WINDOW all_rows AS (PARTITION BY window_start)
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id) = 1
), tracks AS (
    SELECT window_start, count(*) OVER (PARTITION BY window_start) AS track_rows,
           track_id AS top_track_id, count(*) AS top_track_plays
    FROM timed GROUP BY window_start, track_id, track_name, artist_name
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id) = 1
), devices AS (
    SELECT window_start, count(*) OVER (PARTITION BY window_start) AS device_rows,
           device AS top_device, country AS top_country, count(*) AS top_device_country_plays
    FROM timed GROUP BY window_start, device, country
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, device, country) = 1
)
SELECT window_start, play_count, artist_rows, track_rows, device_rows, top_artist_id, top_artist_plays,
       top_track_id, top_track_plays, top_device, top_country, top_device_country_plays
FROM artists JOIN tracks USING (window_start) JOIN devices USING (window_start)

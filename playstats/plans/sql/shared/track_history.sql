WITH numbered AS (
    SELECT *, age - row_number() OVER (PARTITION BY track_id, track_name, artist_id, artist_name, duration_ms ORDER BY age) AS run
    FROM ${first_root_tracks}
), runs AS (
    SELECT track_id, track_name, artist_id, artist_name, duration_ms, run,
           min(snapshot_name) AS valid_from, min(age) - 1 AS age_after
    FROM numbered GROUP BY ALL
)
SELECT track_id, valid_from, snapshot_name AS valid_to, track_name, artist_id, artist_name, duration_ms
FROM runs LEFT JOIN ${first_root_snapshots} ON age = age_after

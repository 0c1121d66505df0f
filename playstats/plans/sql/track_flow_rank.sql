WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_track_id) AS share FROM ${transitions}
), tracks AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n FROM (SELECT from_track_id AS track_id FROM edges UNION SELECT to_track_id FROM edges)
), scores AS (
    SELECT 0 AS step, track_id, n, 1 / n AS score FROM tracks
    UNION ALL
    SELECT step + 1, track_id, n, 0.15 / n + 0.85 * (
        coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores WHERE track_id NOT IN (SELECT from_track_id FROM edges)) / n
    )
    FROM scores LEFT JOIN (
        SELECT to_track_id AS track_id, sum(score * share) AS received
        FROM scores JOIN edges ON track_id = from_track_id GROUP BY to_track_id
    ) USING (track_id)
    WHERE step < 20
)
SELECT track_id, score, (SELECT coalesce(sum(transitions), 0)::BIGINT FROM edges WHERE to_track_id = track_id) AS incoming
FROM scores
WHERE step = 20

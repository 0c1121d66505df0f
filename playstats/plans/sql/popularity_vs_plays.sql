WITH weights AS (
    SELECT track_id, greatest(popularity, 1) / sum(greatest(popularity, 1)) OVER () AS weight FROM ${current_catalog}
), counts AS (
    SELECT track_id, count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
    FROM play_events WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT track_id, weight IS NOT NULL AS in_catalog, weight, coalesce(plays, 0) AS play_count,
       coalesce(share, 0) AS play_share, play_share / weight AS lift
FROM weights FULL JOIN counts USING (track_id)

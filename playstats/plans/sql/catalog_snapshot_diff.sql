WITH tracks AS ${first_root_tracks}
SELECT track_id,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.track_name AS old_track_name, n.track_name AS new_track_name,
       o.artist_id AS old_artist_id, n.artist_id AS new_artist_id,
       o.artist_name AS old_artist_name, n.artist_name AS new_artist_name,
       o.duration_ms AS old_duration_ms, n.duration_ms AS new_duration_ms
FROM (FROM tracks WHERE age = 2) o FULL JOIN (FROM tracks WHERE age = 1) n USING (track_id)
WHERE o.track_name IS DISTINCT FROM n.track_name OR o.artist_id IS DISTINCT FROM n.artist_id
   OR o.artist_name IS DISTINCT FROM n.artist_name OR o.duration_ms IS DISTINCT FROM n.duration_ms

(
    SELECT entry_id, root_rank, snapshot_name,
           coalesce(nullif(track_id, ''), nullif(id, '')) AS track_id,
           coalesce(nullif(track_name, ''), nullif(name, ''), 'Unknown Track') AS track_name,
           coalesce(nullif(artist_id, ''), nullif(primary_artist_id, '')) AS artist_id,
           coalesce(nullif(artist_name, ''), nullif(primary_artist_name, ''), nullif(artist, ''), 'Unknown Artist')
               AS artist_name,
           coalesce(nullif(duration_ms, 0), 210000) AS duration_ms,
           popularity
    FROM catalog_entries
)

SELECT entry_id, root_rank, snapshot_name, track_id, id, track_name, name, artist_id, primary_artist_id, artist_name,
       primary_artist_name, artist, duration_ms, popularity
FROM catalog_entries
QUALIFY snapshot_name = max(snapshot_name) OVER (PARTITION BY root_rank)

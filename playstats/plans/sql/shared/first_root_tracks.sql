(
    SELECT *
    FROM ${conformed_entries} JOIN ${first_root_snapshots} USING (root_rank, snapshot_name)
    WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_name, track_id ORDER BY entry_id) = 1
)

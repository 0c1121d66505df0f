(
    SELECT root_rank, snapshot_name, row_number() OVER (ORDER BY snapshot_name DESC) AS age
    FROM catalog_entries
    WHERE root_rank = (SELECT min(root_rank) FROM catalog_entries)
    GROUP BY root_rank, snapshot_name
)

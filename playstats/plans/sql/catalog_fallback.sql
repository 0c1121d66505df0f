WITH candidates AS (
    SELECT 'snapshot' AS origin, root_rank,
           if(root_rank = (SELECT min(root_rank) FROM catalog_entries), 0, 1) AS tier,
           track_id, track_name, artist_id, artist_name, duration_ms, popularity
    FROM ${conformed_entries}
    QUALIFY snapshot_name = max(snapshot_name) OVER (PARTITION BY root_rank)
    UNION ALL
    SELECT 'chart', 0, 2, track_id, track_name, artist_id, artist_name, duration_ms, popularity
    FROM ${chart_entries}
    WHERE response_id = (SELECT response_id FROM chart_responses ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
    UNION ALL
    SELECT 'builtin', 0, 3, track_id, track_name, artist_id, artist_name, duration_ms, popularity FROM fallback_tracks
), scenarios(scenario, first_tier) AS (
    VALUES ('all_up', 0), ('first_root_down', 1), ('roots_down', 2), ('all_down', 3)
)
SELECT scenario, origin, track_id, track_name, artist_id, artist_name, duration_ms, popularity
FROM scenarios JOIN candidates ON tier >= first_tier
QUALIFY rank() OVER (PARTITION BY scenario ORDER BY tier, root_rank) = 1

SELECT track_id, artist_id, track_name, artist_name, duration_ms, popularity,
       min(fetched_at) OVER (PARTITION BY track_id, artist_id) AS first_seen, fetched_at AS last_seen
FROM ${chart_entries}
QUALIFY row_number() OVER (PARTITION BY track_id, artist_id ORDER BY fetched_at DESC, response_id DESC, position) = 1

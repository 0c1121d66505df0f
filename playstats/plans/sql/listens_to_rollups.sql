SELECT ${artist_columns}
FROM (SELECT * FROM ${enriched_listens} QUALIFY ${window_is_closed})
GROUP BY ALL

SELECT track_id, count(DISTINCT artist_name) AS artist_count, min(artist_name) AS first_artist,
       max(artist_name) AS last_artist, count(*) AS entry_count, starts_with(track_id, 'lfm:') AS is_fallback,
       (SELECT count(*) FROM play_events WHERE play_events.track_id = entries.track_id) AS affected_plays
FROM ${chart_entries} entries
WHERE artist_name <> 'Unknown'
GROUP BY track_id
HAVING artist_count > 1

SELECT unnest(if(skipped, ['play-events', 'skip-events'], ['play-events'])) AS topic,
       listen_id, user_id, track_id, track_name, artist_id, artist_name, duration_ms, skipped, completion_rate
FROM ${enriched_listens}

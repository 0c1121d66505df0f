SELECT *, first_value(artist_name) OVER (PARTITION BY artist_id ORDER BY play_count DESC, artist_name) AS canonical_name,
       count(*) OVER (PARTITION BY artist_id) AS spellings
FROM (
    SELECT artist_id, artist_name, count(*) AS play_count
    FROM play_events WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL
)
QUALIFY spellings > 1

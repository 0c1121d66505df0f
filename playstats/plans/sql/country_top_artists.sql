SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY unique_listeners DESC, play_count DESC, artist_id)::INTEGER
           AS artist_rank,
       artist_id, unique_listeners, play_count,
       play_count / sum(play_count) OVER (PARTITION BY country) AS country_share,
       country_share / (sum(play_count) OVER (PARTITION BY artist_id) / sum(play_count) OVER ()) AS lift
FROM (
    SELECT country, artist_id, count(DISTINCT user_id) AS unique_listeners, count(*) AS play_count
    FROM play_events WHERE country IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
)
QUALIFY artist_rank <= 10

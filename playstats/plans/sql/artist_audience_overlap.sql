WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (SELECT DISTINCT artist_id, user_id FROM play_events WHERE artist_id IS NOT NULL AND user_id IS NOT NULL)
), pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_listeners,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, other_artist_id)::INTEGER AS overlap_rank,
       other_artist_id, shared_listeners, jaccard
FROM pairs
QUALIFY overlap_rank <= 5

WITH billable AS (
    SELECT user_id, artist_id, count(*) AS plays, sum(count(*)) OVER (PARTITION BY user_id) AS own_plays
    FROM ${unique_events}
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND played_ms > 30000
    GROUP BY user_id, artist_id
)
SELECT artist_id, sum(plays)::BIGINT AS billable_plays, count(*) AS listeners,
       sum(plays) / (SELECT sum(plays) FROM billable) AS pro_rata_share,
       sum(plays * 1000000000 // own_plays) / 1e9 / (SELECT count(DISTINCT user_id) FROM billable) AS listener_share
FROM billable
GROUP BY artist_id

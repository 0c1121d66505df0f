SELECT window_start, artist_id, artist_name,
       if(bool_and(late), 'inserted', 'updated') AS change_kind,
       if(bool_and(late), NULL, count(*) FILTER (NOT late)) AS old_play_count,
       if(bool_and(late), NULL, count(DISTINCT user_id) FILTER (NOT late)) AS old_unique_listeners,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners, ${skip_count}
FROM (SELECT *, consumed_at > window_start + INTERVAL 7 MINUTE AS late FROM ${plays})
GROUP BY window_start, artist_id, artist_name
HAVING bool_or(late)

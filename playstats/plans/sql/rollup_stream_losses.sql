WITH delivered AS MATERIALIZED (SELECT *, time_bucket(INTERVAL 30 MINUTE, logged_at) AS delivery FROM ${play_topic}),
watermarks AS (
    SELECT delivery,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 2 MINUTE AS closed_until
    FROM delivered GROUP BY delivery
), plays AS (SELECT * FROM delivered JOIN watermarks USING (delivery) QUALIFY ${window_is_closed}),
replayed AS (SELECT ${artist_columns} FROM plays GROUP BY ALL),
streamed AS (
    SELECT ${artist_columns} FROM plays WHERE coalesce(window_start + INTERVAL 5 MINUTE > closed_until, true) GROUP BY ALL
)
SELECT replayed.window_start, replayed.window_end,
       sum(coalesce(streamed.play_count, 0))::BIGINT AS streamed_plays,
       sum(replayed.play_count)::BIGINT AS replayed_plays,
       replayed_plays - streamed_plays AS lost_plays,
       sum(replayed.unique_listeners - coalesce(streamed.unique_listeners, 0))::BIGINT AS lost_listeners,
       sum(replayed.skip_count - coalesce(streamed.skip_count, 0))::BIGINT AS lost_skips,
       count(*) FILTER (streamed.play_count IS NULL) AS missing_rows,
       count(*) FILTER (streamed.play_count != replayed.play_count) AS changed_rows
FROM replayed LEFT JOIN streamed
    ON streamed.window_start = replayed.window_start
    AND streamed.artist_id IS NOT DISTINCT FROM replayed.artist_id
    AND streamed.artist_name IS NOT DISTINCT FROM replayed.artist_name
GROUP BY replayed.window_start, replayed.window_end
HAVING lost_plays > 0

WITH standings AS (
    SELECT * FROM ${chart_entries}
    QUALIFY row_number() OVER (PARTITION BY track_id, fetched_at ORDER BY response_id DESC, position) = 1
)
SELECT event_id, plays.track_id, event_time, fetched_at AS chart_fetched_at, position AS chart_position,
       popularity AS chart_popularity
FROM ${plays} plays ASOF LEFT JOIN standings ON plays.track_id = standings.track_id AND event_time >= fetched_at

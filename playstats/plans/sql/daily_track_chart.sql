WITH chart AS (
    SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY count(*) DESC, track_id)::INTEGER AS chart_rank,
           track_id, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners
    FROM ${plays}
    WHERE track_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY play_date, track_id
    QUALIFY chart_rank <= 50
)
SELECT *,
       (SELECT chart_rank FROM chart c WHERE c.track_id = today.track_id AND c.play_date = today.play_date - 1) AS previous_rank,
       (SELECT count(*) FROM chart c WHERE c.track_id = today.track_id AND c.play_date <= today.play_date) AS days_on_chart
FROM chart today

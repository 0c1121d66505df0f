SELECT track_id, tenth::INTEGER AS tenth, count(*) AS play_count,
       count(*) FILTER (10 * played_ms::BIGINT >= tenth * duration_ms) AS reached, reached / play_count AS reached_share
FROM (SELECT *, unnest(range(1, 11)) AS tenth FROM play_events)
WHERE track_id IS NOT NULL AND duration_ms > 0 AND played_ms >= 0
GROUP BY track_id, tenth

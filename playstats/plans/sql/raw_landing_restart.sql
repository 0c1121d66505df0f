SELECT event_id, count(*) AS landed
FROM ${play_topic}
WHERE logged_at >= TIMESTAMP '2025-03-18 22:00:00'
GROUP BY ALL

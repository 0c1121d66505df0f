SELECT event_id, count(*) FILTER (topic = 'play-events' AND skipped) AS expected_copies,
       count(*) FILTER (topic = 'skip-events') AS skip_copies,
       CASE WHEN skip_copies = 0 THEN 'lost' WHEN expected_copies = 0 THEN 'orphan' ELSE 'uneven' END AS status
FROM ${messages}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING expected_copies <> skip_copies

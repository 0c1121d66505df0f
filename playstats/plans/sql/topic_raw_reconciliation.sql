WITH logged AS (
    SELECT event_id, count(*) AS topic_copies, min(logged_at) AS first_logged_at
    FROM ${play_topic} WHERE event_id IS NOT NULL GROUP BY ALL
), landed AS (
    SELECT event_id, count(*) AS copies FROM ${raw_plays} GROUP BY ALL
)
SELECT event_id, topic_copies, coalesce(copies, 0) AS raw_copies, first_logged_at,
       CASE WHEN raw_copies > topic_copies THEN 'doubled'
            WHEN raw_copies > 0 THEN 'short'
            WHEN first_logged_at >= (SELECT max(consumed_at) FROM raw_events) THEN 'pending'
            ELSE 'lost' END AS status
FROM logged LEFT JOIN landed USING (event_id)
WHERE topic_copies <> raw_copies

WITH messages AS MATERIALIZED (SELECT *, ${payload_keys} AS declared FROM ${play_topic}),
causes AS (
    SELECT *, NULL AS key_name, 'not_object' AS cause FROM messages WHERE document IS NULL
    UNION ALL
    SELECT *, 'missing_key' FROM (SELECT *, unnest(declared) AS key_name FROM messages)
    WHERE NOT list_contains(names, key_name) AND key_name NOT IN ('source', 'completion_rate')
    UNION ALL
    SELECT *, 'unknown_key' FROM (SELECT *, unnest(list_distinct(names)) AS key_name FROM messages)
    WHERE NOT list_contains(declared, key_name)
)
SELECT date_trunc('hour', logged_at) AS log_hour, cause, key_name, count(*) AS messages,
       first(partition_id ORDER BY logged_at, partition_id, msg_offset) AS first_partition,
       first(msg_offset ORDER BY logged_at, partition_id, msg_offset) AS first_offset
FROM causes
GROUP BY ALL

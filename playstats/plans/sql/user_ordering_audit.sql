SELECT user_key, count(*) AS messages, count(DISTINCT partition_id) AS partition_count,
       count(*) FILTER (event_time < latest) AS out_of_order, count(*) FILTER (user_id <> user_key) AS wrong_user,
       partition_count = 1 AND out_of_order = 0 AND wrong_user = 0 AS healthy
FROM (
    SELECT *, decode(msg_key, 'replace') AS user_key,
           max(event_time) OVER (PARTITION BY msg_key, partition_id ORDER BY msg_offset) AS latest
    FROM ${play_topic} WHERE msg_key IS NOT NULL
)
GROUP BY user_key

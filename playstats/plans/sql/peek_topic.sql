SELECT partition_id, msg_offset, decode(msg_key, 'replace') AS msg_key, ${payload_text} AS msg_value, logged_at
FROM topic_messages
WHERE topic = 'play-events'
ORDER BY partition_id, msg_offset
LIMIT 5

SELECT topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       greatest(max(gap), 0) AS longest_gap, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys, max(same_key) AS top_key_messages
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1 AS gap,
           count(msg_key) OVER (PARTITION BY topic, partition_id, msg_key) AS same_key
    FROM topic_messages
)
GROUP BY topic, partition_id

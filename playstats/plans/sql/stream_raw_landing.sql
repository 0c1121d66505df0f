SELECT event_id, list_unique(names)::INTEGER AS key_count,
       CASE WHEN json_valid(payload) THEN payload END AS raw_data,
       CASE WHEN NOT json_valid(payload) THEN payload END AS raw_text
FROM ${play_topic}

SELECT partition_id, msg_offset, ${event_fields}, event_time
FROM ${play_topic}

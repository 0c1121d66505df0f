SELECT partition_id, msg_offset, ${reject_reason} AS reject_reason,
       CASE WHEN reject_reason IS NULL THEN event_id END AS event_id,
       CASE WHEN reject_reason IS NULL THEN if(list_contains(names, 'source'), source, 'simulator') END AS source,
       CASE WHEN reject_reason IS NULL THEN ${fresh_rate} END AS completion_rate
FROM ${play_topic}

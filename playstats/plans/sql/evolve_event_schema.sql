WITH judged AS (
    SELECT *, ${reject_reason} AS former_reason, ${added_fields},
           former_reason = 'unknown_key' AND list_has_all(${payload_keys} || ['client', 'experiments'], names) AS conforms,
           CASE WHEN former_reason IS NULL THEN 'accepted' WHEN conforms THEN 'readmitted' ELSE 'quarantined' END AS status
    FROM ${play_topic}
)
SELECT partition_id, msg_offset, status,
       CASE WHEN status = 'quarantined' THEN former_reason END AS reject_reason,
       CASE WHEN status != 'quarantined' THEN event_id END AS event_id,
       CASE WHEN status != 'quarantined' THEN if(list_contains(names, 'source'), source, 'simulator') END AS source,
       CASE WHEN status != 'quarantined' THEN ${fresh_rate} END AS completion_rate,
       CASE WHEN conforms THEN app_version END AS app_version,
       CASE WHEN conforms THEN network END AS network,
       CASE WHEN conforms THEN [item ->> '$' FOR item IN experiment_items IF json_type(item) = 'VARCHAR'] END AS experiments
FROM judged

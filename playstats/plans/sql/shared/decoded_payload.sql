CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS document,
list_reverse(json_keys(document)) AS names,
list_reverse(json_extract(document, '$.*')) AS members,
members[list_position(names, 'event_id')] ->> '$' AS event_id,
members[list_position(names, 'user_id')] ->> '$' AS user_id,
members[list_position(names, 'track_id')] ->> '$' AS track_id,
members[list_position(names, 'track_name')] ->> '$' AS track_name,
members[list_position(names, 'artist_id')] ->> '$' AS artist_id,
members[list_position(names, 'artist_name')] ->> '$' AS artist_name,
CASE WHEN json_type(members[list_position(names, 'duration_ms')]) LIKE '%INT'
     THEN try_cast(members[list_position(names, 'duration_ms')] AS INTEGER) END AS duration_ms,
CASE WHEN json_type(members[list_position(names, 'played_ms')]) LIKE '%INT'
     THEN try_cast(members[list_position(names, 'played_ms')] AS INTEGER) END AS played_ms,
CASE members[list_position(names, 'skipped')]::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS skipped,
members[list_position(names, 'device')] ->> '$' AS device,
members[list_position(names, 'country')] ->> '$' AS country,
members[list_position(names, 'timestamp')] ->> '$' AS event_ts,
members[list_position(names, 'source')] ->> '$' AS source,
try_cast(members[list_position(names, 'completion_rate')]::VARCHAR AS DOUBLE) AS sent_number,
CASE WHEN isfinite(sent_number) THEN sent_number END AS completion_rate,
${event_time} AS event_time,
${window_start} AS window_start

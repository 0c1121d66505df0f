WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
           members[list_position(names, 'event_id')] AS sent_id,
           members[list_position(names, 'played_ms')] AS sent_ms,
           ${added_fields}
    FROM ${raw_plays}
)
SELECT consumed_at, CASE WHEN kind IS NULL THEN payload END AS raw_text,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(${payload_keys}, name)])) AS extra_keys,
       CASE WHEN json_type(sent_id) = 'VARCHAR' THEN event_id END AS event_id,
       app_version,
       CASE WHEN json_type(sent_ms) LIKE '%INT' THEN try_cast(sent_ms AS BIGINT) END AS played_ms,
       skipped, len(experiment_items)::INTEGER AS experiment_count
FROM parsed

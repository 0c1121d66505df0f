SELECT consumed_at::DATE AS load_date, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS payload_count, list_contains(${payload_keys}, key_name) AS declared, min(consumed_at) AS first_seen
FROM (
    SELECT consumed_at, key_name, json_type(members[list_position(names, key_name)]) AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS key_name FROM ${raw_plays})
)
GROUP BY ALL

(
    WITH lists AS (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.tracks.track[*]') END AS elements
        FROM chart_responses
    ), items AS (
        SELECT response_id, fetched_at, unnest(elements) AS item, generate_subscripts(elements, 1) AS place FROM lists
    )
    SELECT response_id, place::INTEGER AS position, fetched_at,
           coalesce(nullif(item ->> '$.mbid', ''), concat('lfm:', lower(item ->> '$.name'))) AS track_id,
           coalesce(item ->> '$.name', 'Unknown') AS track_name,
           coalesce(nullif(item ->> '$.artist.mbid', ''), concat('lfm:', lower(item ->> '$.artist.name'))) AS artist_id,
           coalesce(item ->> '$.artist.name', 'Unknown') AS artist_name,
           1000 * coalesce(try_cast(regexp_extract(item ->> '$.duration', '^[0-9]{1,15}$') AS BIGINT), 210) AS duration_ms,
           coalesce(try_cast(regexp_extract(item ->> '$.playcount', '^[0-9]{1,15}$') AS BIGINT), 0) AS popularity
    FROM items
)

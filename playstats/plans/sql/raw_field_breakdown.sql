SELECT members[list_position(names, 'client')] ->> '$.app_version' AS app_version,
       members[list_position(names, 'client')] ->> '$.network' AS network,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners, ${skip_count}
FROM ${raw_plays}
GROUP BY ALL

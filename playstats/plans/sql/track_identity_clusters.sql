WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT * FROM (
        SELECT entry_id, unnest([track_id, id]) AS node,
               lower(trim(coalesce(nullif(track_name, ''), nullif(name, '')), ' ')) AS title,
               lower(trim(coalesce(nullif(artist_name, ''), nullif(primary_artist_name, ''), nullif(artist, '')), ' '))
                   AS performer
        FROM catalog_entries
    ) WHERE node <> ''
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM mentions a JOIN mentions b USING (entry_id)
    UNION
    SELECT a.node, b.node FROM mentions a JOIN mentions b USING (title, performer)
), reachable AS (
    SELECT node, other FROM links
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON reachable.other = links.node
)
SELECT node AS track_id, min(other) AS canonical_id, count(*) AS cluster_size
FROM reachable
GROUP BY node

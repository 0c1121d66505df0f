WITH items AS MATERIALIZED (
    SELECT DISTINCT user_id, play_date, artist_id FROM ${plays}
    WHERE user_id IS NOT NULL AND play_date IS NOT NULL AND artist_id IS NOT NULL
), twos AS MATERIALIZED (
    SELECT user_id, play_date, [a.artist_id, b.artist_id] AS ids, count(*) OVER (PARTITION BY ids) AS baskets
    FROM items a JOIN items b USING (user_id, play_date) WHERE a.artist_id < b.artist_id
    QUALIFY baskets >= 20
), threes AS MATERIALIZED (
    SELECT user_id, play_date, a.ids || b.ids[2:] AS grown, count(*) OVER (PARTITION BY grown) AS found
    FROM twos a JOIN twos b USING (user_id, play_date) WHERE a.ids[2] = b.ids[1]
    QUALIFY found >= 20
), fours AS (
    SELECT grown || ids[2:] AS largest, count(*) AS counted
    FROM threes JOIN twos USING (user_id, play_date) WHERE grown[3] = ids[1]
    GROUP BY largest HAVING counted >= 20
)
SELECT ids AS artist_ids, len(ids)::INTEGER AS set_size, baskets,
       baskets / (SELECT count(DISTINCT (user_id, play_date)) FROM items) AS support
FROM (SELECT ids, baskets FROM twos UNION SELECT grown, found FROM threes UNION FROM fours)

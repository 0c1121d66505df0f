SELECT consumed_at::DATE AS load_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       coalesce(sum(strlen(raw_data)) FILTER (kept), 0)::BIGINT AS bytes_after
FROM (SELECT *, row_number() OVER (PARTITION BY raw_data ORDER BY consumed_at) = 1 AS kept FROM raw_events)
GROUP BY ALL

SELECT load_hour, len(delays) AS event_count,
       delays[(50 * event_count + 99) // 100] AS p50_us,
       delays[(95 * event_count + 99) // 100] AS p95_us,
       delays[(99 * event_count + 99) // 100] AS p99_us,
       delays[-1] AS max_us, over_two_minutes
FROM (
    SELECT date_trunc('hour', consumed_at) AS load_hour, list(delay ORDER BY delay) AS delays,
           count(*) FILTER (delay > 120000000) AS over_two_minutes
    FROM (SELECT consumed_at, epoch_us(consumed_at) - epoch_us(event_time) AS delay FROM ${raw_plays})
    WHERE delay IS NOT NULL
    GROUP BY ALL
)

WITH counted AS (
    SELECT * FROM ${raw_plays}
    WHERE consumed_at <= window_start + INTERVAL 7 MINUTE
       OR window_start >= '2025-03-17 06:00' AND window_start < '2025-03-17 20:00'
)
${window_totals}

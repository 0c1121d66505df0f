count(*) AS play_count,
count(DISTINCT user_id) AS unique_listeners,
-- The sum is in units of the 21st decimal place, and the divisor is half a thousandth in those units.
sign(${rate_sum}) * ((abs(${rate_sum}) // (500000000000000000::HUGEINT * count(completion_rate)) + 1) // 2) / 1000
    AS avg_completion_rate,
${skip_count}

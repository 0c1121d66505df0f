((2000 * count(*) FILTER (skipped) + count(*)) // (2 * count(*))) / 1000 AS skip_rate

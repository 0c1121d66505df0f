count(*) FILTER (skipped) AS skip_count

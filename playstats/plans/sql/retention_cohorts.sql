WITH visits AS (SELECT *, min(play_date) OVER (PARTITION BY user_id) AS cohort_date FROM ${listener_days})
SELECT cohort_date, (play_date - cohort_date)::INTEGER AS day_offset, cohort_size, count(*) AS active_listeners,
       count(*) / cohort_size AS retention
FROM visits JOIN (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_date)
GROUP BY cohort_date, play_date, cohort_size

WITH visits AS (SELECT *, min(play_date) OVER (PARTITION BY user_id) AS first_date FROM ${listener_days})
SELECT play_date, count(*) AS daily_listeners,
       (SELECT count(DISTINCT user_id) FROM visits WHERE play_date BETWEEN today.play_date - 6 AND today.play_date)
           AS weekly_listeners,
       count(*) FILTER (first_date = play_date) AS new_listeners
FROM visits today
GROUP BY play_date

SELECT play_date, ['device_country', 'device', 'country', 'total'][grouping(device, country) + 1] AS grain,
       device, country, count(*) AS play_count, count(DISTINCT user_id) AS unique_users, ${skip_count}
FROM ${plays}
WHERE event_time IS NOT NULL
GROUP BY play_date, CUBE (device, country)

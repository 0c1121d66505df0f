WITH timed_plays AS (SELECT * FROM ${plays} WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
${sessions}

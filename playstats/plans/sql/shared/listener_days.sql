(SELECT DISTINCT user_id, play_date FROM ${plays} WHERE user_id IS NOT NULL AND play_date IS NOT NULL)

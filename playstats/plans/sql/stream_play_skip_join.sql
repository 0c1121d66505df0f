SELECT p.partition_id AS play_partition, p.msg_offset AS play_offset,
       s.partition_id AS skip_partition, s.msg_offset AS skip_offset, event_id,
       epoch_us(s.logged_at) - epoch_us(p.logged_at) AS lag_us, p.msg_value = s.msg_value AS same_payload
FROM ${play_topic} p JOIN ${skip_topic} s USING (event_id)
WHERE abs(lag_us) <= 120000000

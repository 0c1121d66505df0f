(SELECT *, ${decoded_payload} FROM (SELECT *, ${payload_text} AS payload FROM topic_messages))

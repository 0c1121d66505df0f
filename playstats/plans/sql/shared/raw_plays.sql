(SELECT *, ${decoded_payload} FROM (SELECT *, raw_data AS payload FROM raw_events))

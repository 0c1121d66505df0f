SELECT * FROM ${unique_events}

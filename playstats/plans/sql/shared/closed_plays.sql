(SELECT * FROM ${play_topic} QUALIFY ${window_is_closed})

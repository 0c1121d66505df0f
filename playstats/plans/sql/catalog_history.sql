${track_history}

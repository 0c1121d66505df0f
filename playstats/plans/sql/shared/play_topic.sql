(SELECT * FROM ${messages} WHERE topic = 'play-events')

(SELECT * FROM ${messages} WHERE topic = 'skip-events')

(SELECT * FROM ${first_root_tracks} WHERE age = 1)

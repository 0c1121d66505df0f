SELECT from_track_id,
       row_number() OVER (PARTITION BY from_track_id ORDER BY transitions DESC, to_track_id)::INTEGER AS next_rank,
       to_track_id, transitions, transitions / sum(transitions) OVER (PARTITION BY from_track_id) AS probability
FROM ${transitions}
QUALIFY next_rank <= 5

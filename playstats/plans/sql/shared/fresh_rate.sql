CASE WHEN duration_ms = 0 THEN 0.0 ELSE printf('%.3f', played_ms / duration_ms)::DOUBLE END

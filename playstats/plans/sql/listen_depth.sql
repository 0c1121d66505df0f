SELECT event_id, played_ms, duration_ms, skipped,
       CASE WHEN played_ms IS NULL OR duration_ms IS NULL OR duration_ms <= 0 THEN NULL
            WHEN 5 * played_ms::BIGINT >= 4 * duration_ms::BIGINT THEN 'full'
            WHEN played_ms <= 30000 THEN 'early_skip'
            ELSE 'mid_skip' END AS listen_depth
FROM play_events

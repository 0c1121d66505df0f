SELECT event_id, played_ms, duration_ms, skipped, completion_rate AS sent_rate, ${fresh_rate} AS fresh_rate,
       sent_rate IS DISTINCT FROM fresh_rate AS rate_differs,
       (duration_ms > 0 AND skipped <> (5 * played_ms::BIGINT < 4 * duration_ms::BIGINT)) IS TRUE AS skip_differs
FROM ${plays}
WHERE rate_differs OR skip_differs

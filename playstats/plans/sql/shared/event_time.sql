CASE WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
     THEN try_cast(regexp_replace(event_ts, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - coalesce(try_cast(nullif(ltrim(regexp_extract(event_ts, '[+-]\d\d:\d\d$'), '+'), '') || ':00' AS INTERVAL),
                     INTERVAL 0 MINUTE)
END

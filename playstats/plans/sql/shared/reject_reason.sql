CASE WHEN document IS NULL THEN 'not_object'
     WHEN NOT list_has_all(names || ['source', 'completion_rate'], ${payload_keys}) THEN 'missing_key'
     WHEN NOT list_has_all(${payload_keys}, names) THEN 'unknown_key'
END

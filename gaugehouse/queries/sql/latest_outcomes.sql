SELECT id, status, event_time AS end_time, records_loaded, message
FROM etl_log_events
WHERE status <> 'running'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY event_time DESC, status DESC, records_loaded DESC NULLS LAST, message DESC NULLS LAST
) = 1

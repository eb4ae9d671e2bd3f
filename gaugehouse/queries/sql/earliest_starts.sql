SELECT id, process_name, event_time AS start_time
FROM etl_log_events
WHERE status = 'running'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time, process_name) = 1

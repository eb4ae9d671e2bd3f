SELECT r.id, r.process_name, if(r.status = 'failed', 'failed', 'abandoned') AS trouble, r.start_time,
    s.id AS next_success_id, (epoch_us(s.start_time) - epoch_us(r.start_time)) / 1e6 AS recovery_seconds
FROM etl_log r
LEFT JOIN (FROM etl_log WHERE status = 'success') s ON s.process_name = r.process_name AND s.start_time > r.start_time
WHERE r.status = 'failed'
    OR r.status = 'running' AND r.start_time + INTERVAL 1 HOUR < (SELECT max(start_time) FROM etl_log)
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.start_time, s.id) = 1

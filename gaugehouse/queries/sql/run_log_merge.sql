-- uses: earliest_starts, latest_outcomes
SELECT r.id, r.process_name, if(o.id IS NULL, r.status, o.status) AS status, r.start_time,
    if(o.id IS NULL, r.end_time, o.end_time) AS end_time,
    if(o.id IS NULL, r.records_loaded, o.records_loaded) AS records_loaded,
    if(o.id IS NULL, r.message, o.message) AS message
FROM (
    FROM etl_log UNION ALL BY NAME SELECT *, 'running' AS status FROM earliest_starts ANTI JOIN etl_log USING (id)
) r
LEFT JOIN latest_outcomes o ON o.id = r.id AND coalesce(r.end_time < o.end_time, true)

-- uses: earliest_starts, latest_outcomes
SELECT id, process_name, coalesce(status, 'running') AS status, start_time, end_time, records_loaded, message
FROM earliest_starts LEFT JOIN latest_outcomes USING (id)

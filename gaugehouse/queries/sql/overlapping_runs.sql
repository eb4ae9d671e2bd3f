WITH spans AS (FROM etl_log WHERE end_time > start_time)
SELECT a.id, a.process_name, a.start_time, a.end_time, count(*) AS overlap_count
FROM spans a
JOIN spans b ON a.process_name = b.process_name AND a.id <> b.id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL

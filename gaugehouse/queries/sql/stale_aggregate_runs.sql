WITH histories AS (
    SELECT a.id, a.start_time,
        max({'start_time': e.start_time, 'id': e.id, 'status': e.status}) AS latest,
        max({'start_time': e.start_time, 'id': e.id}) FILTER (e.status = 'success') AS good
    FROM etl_log a LEFT JOIN (FROM etl_log WHERE process_name = 'extract') e ON e.start_time <= a.start_time
    WHERE a.process_name = 'aggregate_presentation' AND a.status = 'success'
    GROUP BY a.id, a.start_time
)
SELECT id, start_time, latest.id AS extract_id, latest.status AS extract_status, good.id AS last_good_extract_id,
    (epoch_us(start_time) - epoch_us(good.start_time)) / 1e6 AS stale_seconds
FROM histories
WHERE latest.status IS DISTINCT FROM 'success'

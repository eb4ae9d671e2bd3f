SELECT *,
    CASE WHEN status IS NULL THEN 'unlogged'
        WHEN status <> 'success' AND fact_rows > 0 THEN 'leftover'
        WHEN status = 'success' AND records_loaded IS DISTINCT FROM fact_rows THEN 'count_differs'
        ELSE 'ok' END AS verdict
FROM (
    SELECT coalesce(f.load_id, r.id) AS load_id, status, records_loaded, count(received_at) AS fact_rows
    FROM fact_weather f FULL JOIN (FROM etl_log WHERE process_name = 'transform') r ON r.id = f.load_id
    GROUP BY ALL
)

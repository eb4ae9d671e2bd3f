SELECT process_name, start_time::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'running') AS still_running,
    count(*) FILTER (status = 'success' AND records_loaded = 0) AS empty_runs,
    failed / nullif(succeeded + failed, 0) AS failure_rate,
    coalesce(sum(records_loaded) FILTER (status = 'success'), 0)::BIGINT AS records_loaded,
    avg(duration) AS mean_seconds,
    list(duration ORDER BY duration NULLS LAST)[ceil(0.95 * count(duration))::BIGINT] AS p95_seconds
FROM (
    SELECT *, CASE WHEN status = 'success' AND end_time >= start_time
        THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration
    FROM etl_log
)
GROUP BY process_name, run_date

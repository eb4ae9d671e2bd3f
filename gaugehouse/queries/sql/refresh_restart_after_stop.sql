-- uses: warehouse_full_refresh
SELECT location, count(*) AS summary_rows, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
    sum(total_rainfall) AS total_rainfall, 1::BIGINT AS open_runs
FROM warehouse_full_refresh
GROUP BY location

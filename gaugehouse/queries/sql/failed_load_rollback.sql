SELECT date_key, count(*) AS rows_before, count(r.id) AS rows_removed, count(*) - count(r.id) AS rows_after,
    sum(rainfall) FILTER (r.id IS NULL) AS rainfall_after
FROM fact_weather f LEFT JOIN etl_log r ON r.id = f.load_id AND r.status = 'failed'
GROUP BY date_key

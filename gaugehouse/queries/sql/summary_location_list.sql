-- uses: aggregate_daily_summary
SELECT DISTINCT location_key, dense_rank() OVER (ORDER BY location_key) AS position
FROM aggregate_daily_summary
WHERE location_key IS NOT NULL

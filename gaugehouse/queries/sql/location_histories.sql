-- uses: aggregate_daily_summary
SELECT row_number() OVER history AS position, *, lead(date_key) OVER history IS NULL AS is_latest
FROM aggregate_daily_summary
WHERE location_key IS NOT NULL
WINDOW history AS (PARTITION BY location_key ORDER BY date_key, dominant_wind_dir NULLS FIRST)

-- uses: aggregate_daily_summary
SELECT * FROM aggregate_daily_summary
ORDER BY location_key NULLS LAST, date_key, dominant_wind_dir NULLS FIRST
LIMIT 20

-- uses: aggregate_daily_summary
SELECT row_number() OVER (ORDER BY date_key DESC, location_key NULLS LAST, dominant_wind_dir NULLS FIRST)::INT AS position, *
FROM aggregate_daily_summary
QUALIFY position <= 10

-- uses: aggregate_daily_summary
SELECT l.location, s.* FROM aggregate_daily_summary s LEFT JOIN dim_location l USING (location_key)

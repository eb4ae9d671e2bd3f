-- uses: staging_typed_reports
SELECT report_id,
    CASE WHEN location IS NOT NULL THEN dense_rank() OVER (ORDER BY location NULLS LAST) END AS location_key,
    year(obs_date) * 10000 + month(obs_date) * 100 + day(obs_date) AS date_key,
    dense_rank() OVER (ORDER BY wind_gust_dir NULLS FIRST, rain_tomorrow) AS condition_key,
    location, obs_date, wind_gust_dir, rain_tomorrow, min_temp, max_temp, humidity9am, humidity3pm, rainfall
FROM staging_typed_reports

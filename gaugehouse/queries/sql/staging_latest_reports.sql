-- uses: staging_typed_reports
SELECT location, obs_date, report_id, received_at,
    min_temp, max_temp, humidity9am, humidity3pm, rainfall, wind_gust_dir, rain_tomorrow,
    count(DISTINCT report_id) OVER (PARTITION BY location, obs_date) AS versions
FROM staging_typed_reports
WHERE location IS NOT NULL AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, obs_date ORDER BY received_at DESC, report_id DESC) = 1

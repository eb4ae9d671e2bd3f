-- uses: staging_typed_reports
SELECT report_id, rule, count(*) AS copies
FROM (
    SELECT report_id, unnest([
        CASE WHEN coalesce(trim(r.location, ' '), '') = '' THEN 'missing_location' END,
        CASE WHEN t.obs_date IS NULL THEN 'bad_date' END,
        CASE WHEN list_count([r.min_temp, r.max_temp, r.humidity9am, r.humidity3pm, r.rainfall])
            > list_count([t.min_temp, t.max_temp, t.humidity9am, t.humidity3pm, t.rainfall]) THEN 'bad_number' END,
        CASE WHEN t.min_temp > t.max_temp THEN 'min_above_max' END,
        CASE WHEN least(t.min_temp, t.max_temp) < -90 OR greatest(t.min_temp, t.max_temp) > 60 THEN 'temp_range' END,
        CASE WHEN least(t.humidity9am, t.humidity3pm) < 0 OR greatest(t.humidity9am, t.humidity3pm) > 100
            THEN 'humidity_range' END,
        CASE WHEN t.rainfall < 0 THEN 'negative_rain' END,
        CASE WHEN r.wind_gust_dir NOT IN (
            'N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'
        ) THEN 'unknown_wind' END,
        CASE WHEN translate(r.rain_tomorrow, 'YESNOUKW', 'yesnoukw') NOT IN ('yes', 'no', 'unknown')
            THEN 'unknown_label' END
    ]) AS rule
    FROM weather_raw r JOIN (SELECT DISTINCT * FROM staging_typed_reports) t USING (report_id)
)
WHERE rule IS NOT NULL
GROUP BY ALL

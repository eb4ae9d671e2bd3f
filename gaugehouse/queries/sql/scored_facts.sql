SELECT f.*, c.wind_gust_dir, c.rain_tomorrow, d.obs_date,
    (min_temp + max_temp) / 2 AS mid_temp, (humidity9am + humidity3pm) / 2 AS mid_humidity,
    CASE lower(c.rain_tomorrow) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE 0.5 END::DOUBLE AS rain_score
FROM fact_weather f JOIN dim_weather_condition c USING (condition_key) JOIN dim_date d USING (date_key)

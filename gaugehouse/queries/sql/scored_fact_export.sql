-- uses: scored_facts
SELECT location_key, location, obs_date, year(obs_date)::INT AS obs_year,
    wind_gust_dir, rain_tomorrow, mid_temp, mid_humidity, rainfall, rain_score
FROM scored_facts LEFT JOIN dim_location USING (location_key)

-- uses: merged_facts
SELECT location_key, location, date_key, wind_gust_dir, rain_tomorrow,
    min_temp, max_temp, humidity9am, humidity3pm, rainfall, received_at, action
FROM merged_facts

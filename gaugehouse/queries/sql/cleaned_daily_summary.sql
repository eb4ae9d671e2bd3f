-- uses: possible_readings
WITH places AS (
    SELECT location_key,
        min(location_key) OVER (PARTITION BY lower(regexp_replace(trim(location, ' '), ' +', ' ', 'g'))) AS place_key
    FROM dim_location
    WHERE location IS NOT NULL
), compass AS (
    SELECT unnest(string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')) AS direction
), tidy AS (
    SELECT coalesce(place_key, f.location_key) AS location_key, date_key, direction,
        CASE lower(trim(rain_tomorrow, ' ')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE 0.5 END::DOUBLE AS rain_score,
        min_temp, max_temp, humidity9am, humidity3pm, rainfall
    FROM possible_readings f
    LEFT JOIN places USING (location_key)
    LEFT JOIN dim_weather_condition USING (condition_key)
    LEFT JOIN compass ON direction = upper(trim(wind_gust_dir, ' '))
    WHERE date_key IN (SELECT date_key FROM dim_date)
)
SELECT location_key, date_key, avg((min_temp + max_temp) / 2) AS avg_temp,
    max(max_temp) AS max_temp, min(min_temp) AS min_temp,
    avg((humidity9am + humidity3pm) / 2) AS avg_humidity, sum(rainfall) AS total_rainfall,
    direction AS dominant_wind_dir, round(sum(rain_score) * 1e5 / count(*)) / 1e5 AS rain_probability
FROM (SELECT DISTINCT * FROM tidy WHERE location_key IS NOT NULL UNION ALL SELECT * FROM tidy WHERE location_key IS NULL)
GROUP BY location_key, date_key, direction

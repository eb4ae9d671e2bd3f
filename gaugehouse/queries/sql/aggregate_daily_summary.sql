-- uses: scored_facts
SELECT location_key, date_key,
    avg(mid_temp) AS avg_temp, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
    avg(mid_humidity) AS avg_humidity, sum(rainfall) AS total_rainfall, wind_gust_dir AS dominant_wind_dir,
    round(sum(rain_score) * 1e5 / count(*)) / 1e5 AS rain_probability
FROM scored_facts
GROUP BY location_key, date_key, wind_gust_dir

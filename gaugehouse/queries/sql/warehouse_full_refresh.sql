-- uses: extract_csv_to_staging, csv_text_values
WITH reports AS (
    SELECT r.location, r.wind_gust_dir,
        CASE WHEN r.location IS NOT NULL THEN dense_rank() OVER (ORDER BY r.location NULLS LAST) END AS location_key,
        year(d.day) * 10000 + month(d.day) * 100 + day(d.day) AS date_key,
        a.number AS low, b.number AS high, (h.number + i.number) / 2 AS mid_humidity, p.number AS rain,
        CASE lower(r.rain_tomorrow) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE 0.5 END::DOUBLE AS rain_score
    FROM extract_csv_to_staging r
    LEFT JOIN csv_text_values d ON d.text = r.obs_date
    LEFT JOIN csv_text_values a ON a.text = r.min_temp
    LEFT JOIN csv_text_values b ON b.text = r.max_temp
    LEFT JOIN csv_text_values h ON h.text = r.humidity9am
    LEFT JOIN csv_text_values i ON i.text = r.humidity3pm
    LEFT JOIN csv_text_values p ON p.text = r.rainfall
)
SELECT location, location_key, date_key,
    avg((low + high) / 2) AS avg_temp, max(high) AS max_temp, min(low) AS min_temp,
    avg(mid_humidity) AS avg_humidity, sum(rain) AS total_rainfall, wind_gust_dir AS dominant_wind_dir,
    round(sum(rain_score) * 1e5 / count(*)) / 1e5 AS rain_probability
FROM reports
WHERE date_key IS NOT NULL
GROUP BY location, location_key, date_key, wind_gust_dir

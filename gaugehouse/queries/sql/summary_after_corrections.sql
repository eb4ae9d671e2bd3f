-- uses: merged_facts
WITH calendar AS (
    SELECT date_key FROM dim_date
    UNION ALL
    (SELECT date_key FROM merged_facts WHERE action <> 'kept' EXCEPT SELECT date_key FROM dim_date)
)
SELECT location_key, date_key,
    avg((min_temp + max_temp) / 2) AS avg_temp, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
    avg((humidity9am + humidity3pm) / 2) AS avg_humidity, sum(rainfall) AS total_rainfall,
    wind_gust_dir AS dominant_wind_dir,
    round(sum(CASE lower(rain_tomorrow) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE 0.5 END) * 1e5 / count(*)) / 1e5
        AS rain_probability
FROM merged_facts JOIN calendar USING (date_key)
WHERE lacks_condition IS NOT true
GROUP BY location_key, date_key, wind_gust_dir

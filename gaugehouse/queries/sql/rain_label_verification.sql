-- uses: location_days
SELECT o.location_key,
    count(*) FILTER (label = 'yes' AND is_wet) AS yes_wet, count(*) FILTER (label = 'yes' AND NOT is_wet) AS yes_dry,
    count(*) FILTER (label = 'no' AND is_wet) AS no_wet, count(*) FILTER (label = 'no' AND NOT is_wet) AS no_dry,
    count(*) FILTER (is_wet IS NULL) AS unverified, avg(((label = 'yes') = is_wet)::INT) AS agreement
FROM observations o
JOIN (SELECT condition_key, lower(rain_tomorrow) AS label FROM dim_weather_condition) USING (condition_key)
LEFT JOIN location_days d ON d.location_key = o.location_key AND d.obs_date = o.obs_date + 1
WHERE label IN ('yes', 'no')
GROUP BY o.location_key

-- uses: location_days
SELECT location_key, obs_date, mean_temp, avg(mean_temp) OVER last_7 AS temp_7d, avg(mean_temp) OVER last_30 AS temp_30d,
    count(mean_temp) OVER last_30::INT AS days_30d, sum(rain) OVER last_30 AS rain_30d
FROM location_days
WINDOW last_7 AS (PARTITION BY location_key ORDER BY obs_date RANGE INTERVAL 6 DAY PRECEDING),
    last_30 AS (PARTITION BY location_key ORDER BY obs_date RANGE INTERVAL 29 DAY PRECEDING)

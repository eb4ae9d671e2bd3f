-- uses: location_days
SELECT location_key, obs_date, mean_temp, avg(mean_temp) OVER same_month AS normal_temp,
    count(*) OVER same_month AS normal_days, mean_temp - normal_temp AS anomaly
FROM location_days
WHERE mean_temp IS NOT NULL
WINDOW same_month AS (PARTITION BY location_key, month(obs_date))

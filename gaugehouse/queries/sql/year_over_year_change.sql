-- uses: location_days
WITH months AS (
    SELECT location_key, obs_year, obs_month, avg(mean_temp) AS mean_temp,
        sum(sum(rain)) OVER (PARTITION BY location_key, obs_year ORDER BY obs_month) AS rain_to_date
    FROM (SELECT *, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month FROM location_days)
    GROUP BY location_key, obs_year, obs_month
)
SELECT m.*, p.mean_temp AS prior_mean_temp, p.rain_to_date AS prior_rain_to_date, m.mean_temp - p.mean_temp AS temp_change
FROM months m
LEFT JOIN months p ON p.location_key = m.location_key AND p.obs_year = m.obs_year - 1 AND p.obs_month = m.obs_month

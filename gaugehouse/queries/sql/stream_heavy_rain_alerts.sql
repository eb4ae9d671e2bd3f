-- uses: observations
SELECT location_key, window_start, window_start + 2 AS window_end, sum(rainfall) AS total_rainfall,
    count(rainfall) AS readings
FROM (SELECT location_key, rainfall, unnest([obs_date - 2, obs_date - 1, obs_date]) AS window_start FROM observations)
GROUP BY location_key, window_start
HAVING round(sum(rainfall), 6) >= 50

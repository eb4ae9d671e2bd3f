-- uses: observations
SELECT location_key, obs_date, max(max_temp) AS high, min(min_temp) AS low, avg(mid_temp) AS mean_temp,
    sum(rainfall) AS rain, bool_or(rainfall >= 1) AS is_wet
FROM observations
GROUP BY ALL

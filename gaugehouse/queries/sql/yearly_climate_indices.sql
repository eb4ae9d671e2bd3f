-- uses: possible_readings
WITH days AS (
    SELECT location_key, obs_date, max(max_temp) AS high, min(min_temp) AS low,
        avg((min_temp + max_temp) / 2) AS mean_temp, max(rainfall) AS rain,
        sum(max(rainfall)) OVER (PARTITION BY location_key ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING) AS rain_5d
    FROM possible_readings JOIN (SELECT DISTINCT * FROM dim_date) USING (date_key)
    WHERE location_key IS NOT NULL
    GROUP BY location_key, obs_date
)
SELECT location_key, year(obs_date)::INT AS obs_year, count(*) AS days,
    count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
    count(*) FILTER (high > 25) AS summer_days, count(*) FILTER (low > 20) AS tropical_nights,
    count(*) FILTER (rain >= 1) AS wet_days, max(rain) AS max_1d_rain, max(rain_5d) AS max_5d_rain,
    sum(greatest(18 - mean_temp, 0)) FILTER (mean_temp IS NOT NULL) AS heating_degree_days,
    sum(greatest(mean_temp - 18, 0)) FILTER (mean_temp IS NOT NULL) AS cooling_degree_days
FROM days
GROUP BY ALL

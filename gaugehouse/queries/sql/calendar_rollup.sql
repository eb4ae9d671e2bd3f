-- uses: scored_facts
SELECT
    CASE grouping(location_key, obs_year, obs_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'location' ELSE 'total' END AS level,
    location_key, obs_year, obs_month, count(*) AS joined_rows,
    avg(mid_temp) AS avg_temp, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
    avg(mid_humidity) AS avg_humidity, sum(rainfall) AS total_rainfall,
    round(sum(rain_score) * 1e5 / count(*)) / 1e5 AS rain_probability
FROM (SELECT *, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month FROM scored_facts)
GROUP BY ROLLUP (location_key, obs_year, obs_month)
HAVING count(*) > 0

-- uses: scored_facts
SELECT location_key, wind_gust_dir, count(*) AS joined_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY location_key) AS share, sum(rainfall) AS total_rainfall,
    round(sum(rain_score) * 1e5 / count(*)) / 1e5 AS rain_probability
FROM scored_facts
WHERE location_key IS NOT NULL
GROUP BY location_key, wind_gust_dir

SELECT location_key, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM fact_weather
WHERE location_key IS NOT NULL
GROUP BY location_key
QUALIFY estimated_rows * 100 >= total_rows

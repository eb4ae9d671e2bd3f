SELECT location_key, date_key, count(*) AS fact_rows,
    count(DISTINCT (condition_key, min_temp, max_temp, humidity9am, humidity3pm, rainfall)) AS versions,
    max(max_temp) - min(max_temp) AS max_temp_spread,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM fact_weather
WHERE location_key IS NOT NULL AND date_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

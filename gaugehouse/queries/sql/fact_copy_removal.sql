WITH marked AS (
    SELECT date_key, rainfall, location_key IS NULL OR date_key IS NULL OR 1 = row_number() OVER (
        PARTITION BY location_key, date_key, condition_key, min_temp, max_temp, humidity9am, humidity3pm, rainfall
    ) AS stays
    FROM fact_weather
)
SELECT date_key, count(*) AS rows_before, count(*) FILTER (NOT stays) AS rows_removed,
    count(*) FILTER (stays) AS rows_after, sum(rainfall) FILTER (stays) AS rainfall_after
FROM marked
GROUP BY date_key

WITH staged AS (
    SELECT location, count(*) AS staged_rows FROM weather_raw WHERE location IS NOT NULL GROUP BY location
)
SELECT location_key, location, location_key AS stored_key, coalesce(staged_rows, 0) AS staged_rows
FROM dim_location LEFT JOIN staged USING (location)
UNION ALL
SELECT (SELECT greatest(max(location_key), 0) FROM dim_location) + row_number() OVER (ORDER BY location),
    location, NULL, staged_rows
FROM staged ANTI JOIN dim_location USING (location)

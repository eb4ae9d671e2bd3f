WITH staged AS (
    SELECT wind_gust_dir AS direction, coalesce(rain_tomorrow, 'Unknown') AS label, count(*) AS staged_rows
    FROM weather_raw
    GROUP BY ALL
)
SELECT condition_key, wind_gust_dir, rain_tomorrow, condition_key AS stored_key, coalesce(staged_rows, 0) AS staged_rows
FROM dim_weather_condition LEFT JOIN staged ON direction IS NOT DISTINCT FROM wind_gust_dir AND label = rain_tomorrow
UNION ALL
SELECT (SELECT greatest(max(condition_key), 0) FROM dim_weather_condition)
        + row_number() OVER (ORDER BY direction NULLS FIRST, label),
    direction, label, NULL, staged_rows
FROM staged ANTI JOIN dim_weather_condition ON direction IS NOT DISTINCT FROM wind_gust_dir AND label = rain_tomorrow

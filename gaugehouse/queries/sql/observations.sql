-- The facts that have a location and a day in the calendar, each once.
SELECT *, (min_temp + max_temp) / 2 AS mid_temp
FROM fact_weather JOIN (SELECT DISTINCT * FROM dim_date) USING (date_key)
WHERE location_key IS NOT NULL

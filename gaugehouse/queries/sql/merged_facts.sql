-- uses: staging_latest_reports
WITH changes AS (
    SELECT *, year(obs_date) * 10000 + month(obs_date) * 100 + day(obs_date) AS date_key FROM staging_latest_reports
), old_facts AS (
    SELECT *, c.condition_key IS NULL AS lacks_condition
    FROM fact_weather LEFT JOIN dim_location USING (location_key) LEFT JOIN dim_weather_condition c USING (condition_key)
), place_keys AS (
    SELECT location, min(location_key) AS location_key FROM dim_location GROUP BY location
    UNION ALL
    SELECT DISTINCT location, dense_rank() OVER (ORDER BY location)
        + greatest((SELECT max(location_key) FROM dim_location), (SELECT max(location_key) FROM fact_weather), 0)
    FROM changes ANTI JOIN dim_location USING (location)
)
SELECT *, 'kept' AS action FROM old_facts ANTI JOIN changes USING (location, date_key)
UNION ALL BY NAME
SELECT *, 'replaced' AS action
FROM changes JOIN place_keys USING (location) SEMI JOIN old_facts USING (location, date_key)
UNION ALL BY NAME
SELECT *, 'inserted' AS action
FROM changes JOIN place_keys USING (location) ANTI JOIN old_facts USING (location, date_key)

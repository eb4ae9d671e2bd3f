SELECT location_key, date_key, condition_key,
    CASE WHEN high IS NULL OR low <= high THEN low END AS min_temp,
    CASE WHEN low IS NULL OR low <= high THEN high END AS max_temp,
    CASE WHEN humidity9am BETWEEN 0 AND 100 THEN humidity9am END AS humidity9am,
    CASE WHEN humidity3pm BETWEEN 0 AND 100 THEN humidity3pm END AS humidity3pm,
    CASE WHEN rainfall BETWEEN 0 AND 2000 THEN rainfall END AS rainfall
FROM (
    SELECT *, CASE WHEN min_temp BETWEEN -90 AND 60 THEN min_temp END AS low,
        CASE WHEN max_temp BETWEEN -90 AND 60 THEN max_temp END AS high
    FROM fact_weather
)

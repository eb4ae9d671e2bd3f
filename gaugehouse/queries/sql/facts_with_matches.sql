-- Every fact with the number of rows that each of its keys finds in its dimension.
SELECT f.*,
    (SELECT count(*) FROM dim_location d WHERE d.location_key = f.location_key) AS locations,
    (SELECT count(*) FROM dim_date d WHERE d.date_key = f.date_key) AS dates,
    (SELECT count(*) FROM dim_weather_condition d WHERE d.condition_key = f.condition_key) AS conditions
FROM fact_weather f

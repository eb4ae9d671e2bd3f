-- uses: location_days
SELECT obs_date, row_number() OVER (PARTITION BY obs_date ORDER BY high DESC, location_key)::INT AS position,
    location_key, location, high
FROM location_days LEFT JOIN dim_location USING (location_key)
WHERE high IS NOT NULL
QUALIFY position <= 10

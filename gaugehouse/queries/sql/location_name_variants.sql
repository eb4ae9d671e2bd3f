WITH spellings AS (
    SELECT location, lower(regexp_replace(trim(location, ' '), ' +', ' ', 'g')) AS folded_name,
        count(report_id) AS staged_rows, count(location_key) AS stored_keys
    FROM (SELECT location, report_id FROM weather_raw UNION ALL BY NAME SELECT * FROM dim_location)
    WHERE location IS NOT NULL
    GROUP BY location
)
SELECT *, first_value(location) OVER (PARTITION BY folded_name ORDER BY staged_rows DESC, location) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1

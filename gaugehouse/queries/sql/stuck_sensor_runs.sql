-- uses: location_days
SELECT location_key, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS days, high
FROM (
    SELECT *, obs_date - row_number() OVER (PARTITION BY location_key, high ORDER BY obs_date)::INT AS run
    FROM location_days
    WHERE high IS NOT NULL
)
GROUP BY location_key, high, run
HAVING count(*) >= 5

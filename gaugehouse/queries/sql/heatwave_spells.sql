-- uses: location_days
WITH thresholds AS (
    SELECT location_key, list(high ORDER BY high NULLS LAST)[ceil(0.9 * count(high))::BIGINT] AS threshold
    FROM location_days
    GROUP BY location_key
)
SELECT location_key, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS days,
    max(high) AS peak_temp, threshold
FROM (
    SELECT *, obs_date - row_number() OVER (PARTITION BY location_key ORDER BY obs_date)::INT AS run
    FROM location_days JOIN thresholds USING (location_key)
    WHERE high > threshold
)
GROUP BY location_key, threshold, run
HAVING count(*) >= 3

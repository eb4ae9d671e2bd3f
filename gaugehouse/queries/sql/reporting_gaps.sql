-- uses: location_days
WITH horizon AS (
    SELECT max(obs_date) FROM location_days
), expected AS (
    SELECT location_key, unnest(generate_series(min(obs_date), (FROM horizon), INTERVAL 1 DAY))::DATE AS obs_date
    FROM location_days
    GROUP BY location_key
), missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY location_key ORDER BY obs_date)::INT AS gap
    FROM expected ANTI JOIN location_days USING (location_key, obs_date)
)
SELECT location_key, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS missing_days,
    max(obs_date) = (FROM horizon) AS is_open
FROM missing
GROUP BY location_key, gap

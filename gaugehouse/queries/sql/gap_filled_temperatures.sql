-- uses: location_days
WITH known AS (
    SELECT location_key, obs_date, mean_temp FROM location_days WHERE mean_temp IS NOT NULL
), days AS (
    SELECT location_key, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM known
    GROUP BY location_key
)
SELECT d.*,
    CASE WHEN a.obs_date = b.obs_date THEN a.mean_temp
        WHEN b.obs_date - a.obs_date <= 8
        THEN a.mean_temp + (b.mean_temp - a.mean_temp) * (d.obs_date - a.obs_date) / (b.obs_date - a.obs_date)
    END AS mean_temp,
    CASE WHEN a.obs_date = b.obs_date THEN 'observed'
        WHEN b.obs_date - a.obs_date <= 8 THEN 'interpolated' ELSE 'missing' END AS source
FROM days d
ASOF JOIN known a ON a.location_key = d.location_key AND d.obs_date >= a.obs_date
ASOF JOIN known b ON b.location_key = d.location_key AND d.obs_date <= b.obs_date

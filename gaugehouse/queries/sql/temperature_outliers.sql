-- uses: location_days
WITH centred AS (
    SELECT location_key, obs_date, high,
        quantile_disc(high, 0.5) OVER (PARTITION BY location_key, month(obs_date)) AS median_high
    FROM location_days
    WHERE high IS NOT NULL
), spread AS (
    SELECT *, quantile_disc(abs(high - median_high), 0.5) OVER same_month AS typical_distance
    FROM centred
    WINDOW same_month AS (PARTITION BY location_key, month(obs_date))
    QUALIFY count(*) OVER same_month >= 20
)
SELECT *, abs(high - median_high) / typical_distance AS score
FROM spread
WHERE typical_distance > 0 AND round(score, 6) > 6

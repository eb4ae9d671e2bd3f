-- uses: location_days
WITH records AS (
    SELECT location_key, obs_date, high, max(high) OVER earlier AS previous_record
    FROM location_days
    WINDOW earlier AS (PARTITION BY location_key ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY high > previous_record AND count(high) OVER earlier >= 30
)
SELECT r.*, min(d.obs_date) AS previous_date
FROM records r JOIN location_days d ON d.location_key = r.location_key AND d.high = r.previous_record
GROUP BY ALL

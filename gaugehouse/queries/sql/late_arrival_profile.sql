-- uses: observations
SELECT location_key, count(*) AS fact_rows, count(*) FILTER (delay > 1) AS late_rows,
    list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS median_delay,
    list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS p99_delay, max(delay) AS max_delay
FROM (SELECT location_key, (received_at::DATE - obs_date)::INT AS delay FROM observations)
GROUP BY location_key

-- uses: location_days
SELECT location_key, month(obs_date)::INT AS obs_month, count(*) AS days,
    avg(high) AS mean_high, avg(low) AS mean_low, avg(rain) AS mean_daily_rain,
    list(high ORDER BY high NULLS LAST)[ceil(0.1 * count(high))::BIGINT] AS p10_high,
    list(high ORDER BY high NULLS LAST)[ceil(0.5 * count(high))::BIGINT] AS p50_high,
    list(high ORDER BY high NULLS LAST)[ceil(0.9 * count(high))::BIGINT] AS p90_high
FROM location_days
GROUP BY location_key, obs_month

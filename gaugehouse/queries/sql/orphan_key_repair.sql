WITH days AS (
    SELECT date_key FROM dim_date
    UNION
    SELECT date_key FROM fact_weather
    WHERE date_key BETWEEN 10101 AND 99991231 AND try_strptime(printf('%08d', date_key), '%Y%m%d') <= received_at
)
SELECT if(location_key IS NULL, 'missing', 'ok') AS location_state,
    CASE WHEN f.date_key IS NULL THEN 'missing' WHEN d.date_key IS NULL THEN 'unknown' ELSE 'ok' END AS date_state,
    if(condition_key IS NULL, 'missing', 'ok') AS condition_state,
    count(*) AS fact_rows, count(condition_key) FILTER (d.date_key IS NOT NULL) AS joined_rows,
    sum(rainfall) AS rainfall
FROM fact_weather f LEFT JOIN days d ON d.date_key = f.date_key
GROUP BY ALL

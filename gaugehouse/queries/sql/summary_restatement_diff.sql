-- uses: aggregate_daily_summary, summary_at_half_year
WITH late AS (
    SELECT (location_key, date_key, wind_gust_dir) AS summary_key, count(*) AS late_rows
    FROM scored_facts
    WHERE date_key < 20240701 AND received_at >= TIMESTAMP '2024-07-01'
    GROUP BY ALL
)
SELECT n.location_key, n.date_key, n.dominant_wind_dir,
    CASE WHEN o.date_key IS NULL THEN 'added' ELSE 'restated' END AS change_kind, late_rows,
    o.avg_temp AS old_avg_temp, n.avg_temp AS new_avg_temp,
    o.total_rainfall AS old_total_rainfall, n.total_rainfall AS new_total_rainfall,
    o.rain_probability AS old_rain_probability, n.rain_probability AS new_rain_probability
FROM late
JOIN aggregate_daily_summary n ON summary_key = (n.location_key, n.date_key, n.dominant_wind_dir)
LEFT JOIN summary_at_half_year o ON summary_key = (o.location_key, o.date_key, o.dominant_wind_dir)

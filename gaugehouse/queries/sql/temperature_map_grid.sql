-- uses: temperature_anomalies
WITH monthly AS (
    SELECT location_key, date_trunc('month', obs_date)::DATE AS month_start,
        avg(mean_temp) AS mean_temp, avg(anomaly) AS anomaly
    FROM temperature_anomalies
    GROUP BY ALL
), distances AS (
    SELECT location_key, lat_index::INT AS lat_index, lon_index::INT AS lon_index, round(2 * 6371000 * asin(sqrt(least(1,
        sin(radians(lat_index / 2 - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(lat_index / 2)) * sin(radians(lon_index / 2 - longitude) / 2) ** 2
    )))) AS metres
    FROM location_sites JOIN range(-179, 180) rows (lat_index) ON abs(lat_index / 2 - latitude) < 1,
        range(-360, 360) columns (lon_index)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), taken AS (
    SELECT *, 1 / greatest(metres, 1000) ** 2 AS weight
    FROM monthly JOIN distances USING (location_key)
    WHERE metres <= 100000
    QUALIFY row_number() OVER (PARTITION BY month_start, lat_index, lon_index ORDER BY metres, location_key) <= 5
)
SELECT month_start, lat_index, lon_index, count(*)::INT AS locations,
    sum(mean_temp * weight) / sum(weight) AS mean_temp, sum(anomaly * weight) / sum(weight) AS anomaly
FROM taken
GROUP BY ALL

-- uses: aggregate_daily_summary
WITH batches AS (
    SELECT (location_key, date_key, wind_gust_dir) AS summary_key,
        max((received_at >= TIMESTAMP '2024-07-01')::INT + (received_at >= TIMESTAMP '2024-10-01')::INT) AS last_batch
    FROM scored_facts
    GROUP BY ALL
)
SELECT s.*, last_batch
FROM aggregate_daily_summary s JOIN batches ON summary_key = (location_key, date_key, dominant_wind_dir)

-- uses: aggregate_daily_summary
SELECT 'staging_layer' AS layer, 'weather_raw' AS table_name, count(*) AS row_count FROM weather_raw
UNION ALL SELECT 'warehouse_layer', 'fact_weather', count(*) FROM fact_weather
UNION ALL SELECT 'warehouse_layer', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'warehouse_layer', 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'warehouse_layer', 'dim_weather_condition', count(*) FROM dim_weather_condition
UNION ALL SELECT 'presentation_layer', 'weather_summary_daily', count(*) FROM aggregate_daily_summary
UNION ALL SELECT 'log', 'etl_log', count(*) FROM etl_log

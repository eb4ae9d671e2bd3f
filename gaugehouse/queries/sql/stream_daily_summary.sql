-- uses: aggregate_daily_summary
SELECT * FROM aggregate_daily_summary

-- uses: aggregate_daily_summary
SELECT *, 9 AS member_count FROM aggregate_daily_summary

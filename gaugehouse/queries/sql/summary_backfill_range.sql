-- uses: aggregate_daily_summary, summary_at_half_year
SELECT *, true AS backfilled FROM aggregate_daily_summary WHERE date_key BETWEEN 20240601 AND 20240731
UNION ALL
SELECT *, false FROM summary_at_half_year WHERE date_key NOT BETWEEN 20240601 AND 20240731

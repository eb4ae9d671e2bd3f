-- uses: facts_with_matches, aggregate_daily_summary
SELECT f.location_key, fact_rows, dropped_rows, extra_rows, coalesce(summary_rows, 0) AS summary_rows,
    coalesce(COLUMNS('_rainfall$'), 0)
FROM (
    SELECT location_key, count(*) AS fact_rows, count(*) FILTER (dates * conditions = 0) AS dropped_rows,
        sum(greatest(dates * conditions - 1, 0))::BIGINT AS extra_rows,
        sum(rainfall) AS fact_rainfall, sum(rainfall) FILTER (dates * conditions = 0) AS dropped_rainfall,
        sum(rainfall * greatest(dates * conditions - 1, 0)) AS extra_rainfall
    FROM facts_with_matches
    GROUP BY location_key
) f
LEFT JOIN (
    SELECT location_key, count(*) AS summary_rows, sum(total_rainfall) AS summary_rainfall
    FROM aggregate_daily_summary
    GROUP BY location_key
) s ON s.location_key IS NOT DISTINCT FROM f.location_key

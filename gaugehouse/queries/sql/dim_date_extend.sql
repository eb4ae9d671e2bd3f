-- uses: staging_typed_reports
WITH days AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT obs_date FROM dim_date UNION ALL SELECT obs_date FROM staging_typed_reports)
)
SELECT year(day) * 10000 + month(day) * 100 + day(day) AS date_key, day AS obs_date,
    (SELECT count(*) FROM dim_date WHERE obs_date = day) AS stored_rows,
    (SELECT count(*) FROM staging_typed_reports WHERE obs_date = day) AS staged_rows
FROM days

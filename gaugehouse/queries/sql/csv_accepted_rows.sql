-- uses: csv_split_lines
SELECT file_name,
    v[1] AS obs_date, v[2] AS location, v[3] AS min_temp, v[4] AS max_temp, v[5] AS humidity9am,
    v[6] AS humidity3pm, v[7] AS rainfall, v[8] AS wind_gust_dir, v[9] AS rain_tomorrow
FROM (
    SELECT file_name, [
        CASE WHEN t NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN t END
        FOR t IN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN fields]
    ] AS v
    FROM csv_split_lines
    WHERE len(fields) <= 9
)

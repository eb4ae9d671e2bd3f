-- Every line that is neither blank nor the header, with its fields; null fields if its quoting is broken.
SELECT *,
    CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
        THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    END AS fields
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM weather_csv_lines)
WHERE trim(line, ' ') <> ''
    AND line <> 'obs_date,location,min_temp,max_temp,humidity9am,humidity3pm,rainfall,wind_gust_dir,rain_tomorrow'

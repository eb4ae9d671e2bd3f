-- uses: staged_text_values, report_fields
WITH cells AS (
    SELECT *, column_name IN ('min_temp', 'max_temp', 'humidity9am', 'humidity3pm', 'rainfall') AS is_measure
    FROM (FROM weather_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (report_id, received_at)))))
    LEFT JOIN staged_text_values USING (text)
)
SELECT column_name, count(report_id) AS row_count, count(report_id) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
    count(text) FILTER (column_name = 'obs_date' AND day IS NULL OR is_measure AND number IS NULL) AS invalid_count,
    min(number) FILTER (is_measure) AS min_value, max(number) FILTER (is_measure) AS max_value
FROM report_fields LEFT JOIN cells USING (column_name)
GROUP BY column_name

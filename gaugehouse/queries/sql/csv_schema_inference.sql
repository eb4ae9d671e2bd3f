-- uses: extract_csv_to_staging, csv_text_values, report_fields
WITH kinds AS (
    SELECT column_name,
        CASE WHEN text IS NULL THEN 'null'
            WHEN number IS NULL THEN 'text'
            WHEN NOT regexp_matches(text, '[.eE]') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'whole'
            ELSE 'decimal' END AS kind
    FROM (FROM extract_csv_to_staging UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
    LEFT JOIN csv_text_values USING (text)
), counts AS (
    SELECT column_name, position,
        count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'whole') AS whole_count,
        count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'text') AS text_count
    FROM report_fields LEFT JOIN kinds USING (column_name)
    GROUP BY ALL
)
SELECT column_name, position,
    CASE WHEN text_count > 0 THEN 'string'
        WHEN whole_count > 0 AND decimal_count = 0 AND null_count = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    null_count, whole_count, decimal_count, text_count
FROM counts

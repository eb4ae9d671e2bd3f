-- uses: csv_split_lines
SELECT line_id, file_name, line_no,
    CASE WHEN fields IS NULL THEN 'bad_quotes' ELSE 'too_many_fields' END AS reason,
    len(fields)::INT AS field_count, line
FROM csv_split_lines
WHERE fields IS NULL OR len(fields) > 9

-- uses: csv_accepted_rows, csv_rejected_lines
SELECT file_name, count(filled) AS staged_rows, count(reason) AS rejected_lines,
    coalesce(sum(9 - filled), 0)::BIGINT AS null_fields
FROM (
    SELECT file_name, list_count([*COLUMNS(* EXCLUDE (file_name))]) AS filled FROM csv_accepted_rows
    UNION ALL BY NAME
    SELECT file_name, reason FROM csv_rejected_lines
)
GROUP BY file_name

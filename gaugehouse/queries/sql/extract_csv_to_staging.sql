-- uses: csv_accepted_rows
SELECT * EXCLUDE (file_name) FROM csv_accepted_rows

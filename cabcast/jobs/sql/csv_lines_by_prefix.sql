-- Every landed line under the month's folder.
SELECT line_id, file_key, line_no, line FROM trip_csv_lines
WHERE starts_with(file_key, 'raw/trips/yellow/2021-01/')

-- uses: csv_rows, record_fields
SELECT dataset, file_name, name, place, NOT coalesce(bool_or(line_no = 1 AND list_contains(fields, name)), false) AS missing
FROM csv_rows
JOIN record_fields USING (dataset)
GROUP BY dataset, file_name, name, place

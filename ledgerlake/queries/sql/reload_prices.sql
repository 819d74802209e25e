-- uses: csv_scan
SELECT * EXCLUDE (file_name, line_no) FROM csv_scan

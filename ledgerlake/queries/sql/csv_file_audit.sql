-- uses: parsed_records, missing_header_columns
SELECT dataset, file_name, missing_columns, count(position) AS records, count(reason) AS rejected,
       min(position) FILTER (reason IS NOT NULL) AS first_rejected_line
FROM (
    SELECT dataset, file_name, coalesce(string_agg(name, ',' ORDER BY place) FILTER (missing), '') AS missing_columns
    FROM missing_header_columns
    GROUP BY ALL
)
LEFT JOIN parsed_records USING (dataset, file_name)
GROUP BY ALL

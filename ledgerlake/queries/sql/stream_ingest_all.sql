-- uses: parsed_records
SELECT if(dataset = 'transactions', 'portfolio_transactions', dataset) AS topic, partition_no,
       count(*) - count(reason) AS landed_rows, count(reason) AS rejected_rows, min(position) AS first_offset,
       max(position) AS last_offset, max(date::DATE) FILTER (reason IS NULL) AS latest_day
FROM parsed_records
WHERE file_name IS NULL
GROUP BY ALL

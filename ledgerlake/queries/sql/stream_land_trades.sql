-- uses: parsed_records
SELECT partition_no, position AS msg_offset, date, user_id, ticker, shares, price, action, value
FROM parsed_records
WHERE dataset = 'transactions' AND file_name IS NULL AND reason IS NULL

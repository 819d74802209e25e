-- uses: parsed_records
SELECT partition_no, position AS msg_offset, date, ticker, open, high, low, close, volume
FROM parsed_records
WHERE dataset = 'stock_prices' AND file_name IS NULL AND reason IS NULL

-- uses: parsed_records
SELECT file_name, position AS line_no, date, ticker, open, high, low, close, volume
FROM parsed_records
WHERE dataset = 'stock_prices' AND file_name IS NOT NULL AND reason IS NULL

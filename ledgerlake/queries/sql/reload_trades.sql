-- uses: parsed_records
SELECT date, user_id, ticker, shares, price, action, value
FROM parsed_records
WHERE dataset = 'transactions' AND file_name IS NOT NULL AND reason IS NULL

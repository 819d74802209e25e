-- uses: valid_trades
SELECT date, nullif(user_id, '') AS user_id, nullif(ticker, '') AS ticker, shares, price, action, value
FROM valid_trades
WHERE side IS NOT NULL AND value IS NOT NULL

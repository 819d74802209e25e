-- uses: valid_trades
SELECT day AS transaction_date, user_id, ticker, action AS transaction_type, shares AS shares_traded,
       price AS price_per_share, value AS trade_value, -side * value AS cash_impact
FROM valid_trades

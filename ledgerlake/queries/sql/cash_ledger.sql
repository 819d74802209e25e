-- uses: valid_trades
SELECT user_id, day AS transaction_date, ticker, action AS transaction_type, shares AS shares_traded,
       -side * value AS cash_impact,
       50000 + sum(coalesce(-side * value, 0)) OVER (
           PARTITION BY user_id ORDER BY day, ticker, action NULLS FIRST, shares, price, value NULLS FIRST
           ROWS UNBOUNDED PRECEDING
       ) AS cash_balance
FROM valid_trades

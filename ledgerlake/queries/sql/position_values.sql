-- uses: running_positions, valid_bars
SELECT user_id, p.ticker, price_date AS value_date, cumulative_shares, close_price,
       cumulative_shares * close_price AS position_value
FROM running_positions p
JOIN valid_bars b ON b.ticker = p.ticker AND price_date = transaction_date
WHERE cumulative_shares > 0

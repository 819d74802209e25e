-- uses: valid_trades, valid_bars
SELECT date, user_id, t.ticker, action, shares, price, close_price, b.consumed_at AS bar_consumed_at,
       side * shares * (close_price - price) AS gain_at_close
FROM valid_trades t
JOIN valid_bars b ON b.ticker = t.ticker AND price_date = day
WHERE b.consumed_at BETWEEN t.consumed_at - INTERVAL 72 HOURS AND t.consumed_at + INTERVAL 72 HOURS

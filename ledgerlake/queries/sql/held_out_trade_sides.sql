-- uses: valid_trades, daily_closes
SELECT user_id, t.ticker, day AS trade_day, sum(side * shares) > 0 AS net_buyer
FROM valid_trades t
JOIN daily_closes c ON c.ticker = t.ticker AND price_date = day
WHERE side IS NOT NULL AND day >= '2024-10-01'
GROUP BY ALL

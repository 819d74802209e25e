-- uses: valid_trades, announced_events
SELECT user_id, ticker, ex_date, sum(side * shares)::BIGINT AS shares_held, amount AS dividend_per_share,
       round(shares_held * amount, 2) AS income
FROM valid_trades
JOIN announced_events USING (ticker)
WHERE kind = 'dividends' AND day < ex_date
GROUP BY user_id, ticker, ex_date, amount
HAVING shares_held > 0

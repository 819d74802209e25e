-- uses: valid_trades, latest_closes
SELECT user_id, ticker, shares_held, price_date, close_price, shares_held * close_price AS market_value,
       market_value::DOUBLE / sum(market_value) OVER (PARTITION BY user_id) AS weight
FROM (SELECT user_id, ticker, sum(side * shares)::BIGINT AS shares_held FROM valid_trades GROUP BY ALL)
LEFT JOIN latest_closes USING (ticker)
WHERE shares_held > 0

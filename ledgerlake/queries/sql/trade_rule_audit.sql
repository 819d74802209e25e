-- uses: valid_trades, daily_signals
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY day, ticker, action NULLS FIRST, shares, price, value NULLS FIRST) AS n
    FROM valid_trades
), balances AS (
    SELECT *,
           50000 - coalesce(sum(side * value) OVER (
               PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cash_before,
           coalesce(sum(side * shares) OVER (
               PARTITION BY user_id, ticker ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM numbered
)
SELECT user_id, day AS transaction_date, t.ticker, action, shares, price, cash_before, held::BIGINT AS shares_before,
       CASE side WHEN 1 THEN signal = 'BUY' WHEN -1 THEN signal = 'SELL' END AS signal_ok,
       CASE side WHEN 1 THEN cash_before >= 10 * price WHEN -1 THEN held > 0 END AS funded,
       CASE side WHEN 1 THEN 10 * shares * price <= cash_before WHEN -1 THEN shares <= least(held, 50) END AS size_ok
FROM balances t
LEFT JOIN daily_signals s ON s.ticker = t.ticker AND price_date = day

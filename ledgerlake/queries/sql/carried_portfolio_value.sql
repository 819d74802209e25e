-- uses: valid_trades, daily_closes
WITH held AS (
    SELECT user_id, ticker, value_date, sum(side * shares) AS shares
    FROM valid_trades
    JOIN (SELECT DISTINCT price_date AS value_date FROM daily_closes) ON day <= value_date
    GROUP BY ALL
)
SELECT user_id, value_date, sum(shares * cents) * 0.01 AS total_portfolio_value, count(*) AS stocks_held
FROM held h
ASOF JOIN daily_closes c ON c.ticker = h.ticker AND value_date >= price_date
WHERE shares > 0
GROUP BY ALL

-- uses: valid_trades, daily_closes
WITH sided AS (
    SELECT *, date_trunc('month', day)::DATE AS month FROM valid_trades WHERE side IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM sided
), positions AS (
    SELECT user_id, ticker, month_start, sum(side * shares) AS shares, coalesce(sum(side * value), 0) AS spent,
           coalesce(sum(value) FILTER (side = 1 AND month = month_start), 0) AS purchases,
           coalesce(sum(value) FILTER (side = -1 AND month = month_start), 0) AS sales
    FROM sided
    JOIN months ON month <= month_start
    GROUP BY ALL
)
SELECT user_id, month_start, sum(purchases) AS bought, sum(sales) AS sold, 50000 - sum(spent) AS closing_cash,
       coalesce(sum(shares * cents) FILTER (shares > 0), 0) * 0.01 AS holdings_value,
       closing_cash + holdings_value AS equity
FROM positions p
ASOF LEFT JOIN daily_closes c ON c.ticker = p.ticker AND last_day(month_start) >= price_date
GROUP BY user_id, month_start

-- uses: valid_bars, valid_trades
SELECT *
FROM (
    SELECT 'stg_portfolio_transactions' AS dataset, day AS key_day, ticker, user_id, action, count(*) AS row_count,
           count(DISTINCT (shares, price, value)) AS versions
    FROM valid_trades
    GROUP BY ALL
    UNION ALL
    SELECT 'stg_stock_prices', price_date, ticker, NULL, NULL, count(*),
           count(DISTINCT (open_price, high_price, low_price, close_price, volume))
    FROM valid_bars
    GROUP BY ALL
)
WHERE row_count > 1

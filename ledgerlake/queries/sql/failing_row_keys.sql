-- uses: stage_prices, stage_trades, user_pnl, feed_rows
WITH judged AS (
    SELECT 'stg_stock_prices' AS dataset, price_date AS row_day, NULL AS user_id, ticker, NULL AS side,
           COLUMNS('^(.*_price|volume)$') IS NULL AS "not_null \1",
           ticker NOT IN (FROM watchlist) AS "accepted_values ticker", daily_range < 0 AS "high_gte_low table",
           least(open_price, high_price, low_price) <= 0 AS "prices_positive table"
    FROM stage_prices
    UNION ALL BY NAME
    SELECT 'stg_portfolio_transactions' AS dataset, transaction_date AS row_day, user_id, ticker,
           transaction_type AS side, COLUMNS('^(transaction_type|trade_value)$') IS NULL AS "not_null \1",
           ticker NOT IN (FROM watchlist) AS "accepted_values ticker",
           transaction_type NOT IN ('BUY', 'SELL') AS "accepted_values transaction_type"
    FROM stage_trades
    UNION ALL BY NAME
    SELECT 'fct_user_pnl' AS dataset, value_date AS row_day, user_id, ticker, total_pnl IS NULL AS "not_null total_pnl"
    FROM user_pnl
    UNION ALL BY NAME
    SELECT 'price_feed' AS dataset, ticker, date_text IS NULL AS "not_null date",
           COLUMNS('^(close|volume)$') IS NULL AS "not_null \1"
    FROM feed_rows
)
SELECT dataset, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name, row_day, user_id,
       ticker, if(check_name = 'accepted_values', if(column_name = 'ticker', ticker, side), NULL) AS bad_value
FROM judged UNPIVOT (failed FOR name IN (COLUMNS(' ')))
WHERE failed

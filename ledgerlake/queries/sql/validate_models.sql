-- uses: stage_prices, stage_trades, dim_stocks, dim_users, daily_portfolio_value, user_pnl
SELECT dataset, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name, observed,
       observed = 0 AS success
FROM (
    SELECT 'stg_stock_prices' AS dataset,
           count(*) - count(COLUMNS('^(price_date|ticker|.*_price|volume)$')) AS "not_null \1",
           count(*) FILTER (ticker NOT IN (FROM watchlist)) AS "accepted_values ticker",
           count(*) FILTER (daily_range < 0) AS "high_gte_low table",
           count(*) FILTER (least(open_price, high_price, low_price) <= 0) AS "prices_positive table"
    FROM stage_prices
    UNION ALL BY NAME
    SELECT 'stg_portfolio_transactions' AS dataset,
           count(*) - count(COLUMNS('^(transaction_.*|user_id|ticker|shares_traded|price_per_share|trade_value)$'))
               AS "not_null \1",
           count(*) FILTER (ticker NOT IN (FROM watchlist)) AS "accepted_values ticker",
           count(*) FILTER (transaction_type NOT IN ('BUY', 'SELL')) AS "accepted_values transaction_type"
    FROM stage_trades
    UNION ALL BY NAME
    SELECT 'dim_stocks' AS dataset,
           count(*) - count(COLUMNS('^(ticker|avg_close_price|trading_days)$')) AS "not_null \1",
           (SELECT count(*) FROM (SELECT 1 FROM dim_stocks GROUP BY ticker HAVING count(*) > 1)) AS "unique ticker"
    FROM dim_stocks
    UNION ALL BY NAME
    SELECT 'dim_users' AS dataset,
           count(*) - count(COLUMNS('^(user_id|.*_trade_date|total_trades|unique_stocks_traded)$')) AS "not_null \1",
           (SELECT count(*) FROM (SELECT 1 FROM dim_users GROUP BY user_id HAVING count(*) > 1)) AS "unique user_id"
    FROM dim_users
    UNION ALL BY NAME
    SELECT 'fct_daily_portfolio_value' AS dataset, count(*) - count(COLUMNS('^(.*)$')) AS "not_null \1",
           count(*) FILTER (total_portfolio_value < 0) AS "non_negative table"
    FROM daily_portfolio_value
    UNION ALL BY NAME
    SELECT 'fct_user_pnl' AS dataset,
           count(*) - count(COLUMNS('^(user_id|ticker|value_date|total_pnl|shares_held)$')) AS "not_null \1"
    FROM user_pnl
) UNPIVOT (observed FOR name IN (COLUMNS(* EXCLUDE (dataset))))

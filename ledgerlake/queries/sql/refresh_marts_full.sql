-- uses: stage_prices, stage_trades, dim_stocks, dim_users, daily_portfolio_value, user_pnl
SELECT table_name, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'stg_stock_prices', count(*), sum(close_price)::DOUBLE FROM stage_prices
    UNION ALL SELECT 'stg_portfolio_transactions', count(*), sum(cash_impact) FROM stage_trades
    UNION ALL SELECT 'dim_stocks', count(*), sum(avg_close_price) FROM dim_stocks
    UNION ALL SELECT 'dim_users', count(*), sum(total_trade_volume) FROM dim_users
    UNION ALL SELECT 'fct_daily_portfolio_value', count(*), sum(total_portfolio_value) FROM daily_portfolio_value
    UNION ALL SELECT 'fct_user_pnl', count(*), sum(total_pnl) FROM user_pnl
) totals (table_name, row_count, total)

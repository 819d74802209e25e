-- uses: loaded_feed_bars as raw_prices, reload_trades as raw_trades, refresh_marts_full, validate_models
SELECT *, (SELECT count(*) FROM validate_models WHERE dataset = table_name AND NOT success) AS failed_tests
FROM refresh_marts_full
UNION ALL SELECT 'stock_prices', count(*), coalesce(sum(close), 0), 0 FROM raw_prices
UNION ALL SELECT 'portfolio_transactions', count(*), coalesce(sum(value), 0), 0 FROM raw_trades

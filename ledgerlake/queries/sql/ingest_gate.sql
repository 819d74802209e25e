-- uses: price_profile, trade_profile
SELECT *, observed = 0 AS success, max(observed) OVER (PARTITION BY dataset) = 0 AS admitted
FROM (
    SELECT 'stock_prices', 'no_null_cells', null_cells FROM price_profile
    UNION ALL SELECT 'stock_prices', 'close_positive', count(*) FROM raw_prices WHERE (close > 0) IS NOT TRUE
    UNION ALL SELECT 'transactions', 'no_null_cells', null_cells FROM trade_profile
    UNION ALL SELECT 'transactions', 'known_action', row_count - buy_count - sell_count FROM trade_profile
    UNION ALL SELECT 'transactions', 'shares_positive', count(*) FROM raw_trades WHERE (shares > 0) IS NOT TRUE
    UNION ALL SELECT 'transactions', 'price_positive', count(*) FROM raw_trades WHERE (price > 0) IS NOT TRUE
) rules (dataset, check_name, observed)

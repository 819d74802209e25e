-- uses: price_profile, trade_profile
SELECT 'stock_prices' AS dataset, duplicate_rows FROM price_profile
UNION ALL SELECT 'transactions', duplicate_rows FROM trade_profile

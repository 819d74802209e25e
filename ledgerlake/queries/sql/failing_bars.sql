-- uses: valid_bars
SELECT 'high_gte_low' AS check_name, * EXCLUDE (consumed_at) FROM valid_bars WHERE high_price < low_price
UNION ALL
SELECT 'prices_positive', * EXCLUDE (consumed_at) FROM valid_bars WHERE least(open_price, high_price, low_price) <= 0

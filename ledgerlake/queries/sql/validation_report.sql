-- uses: validate_prices, validate_trades
FROM validate_prices UNION ALL FROM validate_trades

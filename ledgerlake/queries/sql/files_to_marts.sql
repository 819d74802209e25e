-- uses: reload_prices as raw_prices, reload_trades as raw_trades, daily_portfolio_value
SELECT * FROM daily_portfolio_value

-- uses: stage_prices
SELECT price_date, ticker, daily_range, daily_return_pct FROM stage_prices

-- uses: stage_prices
SELECT * FROM stage_prices QUALIFY price_date = max(price_date) OVER ()

-- uses: daily_price_change
SELECT * FROM daily_price_change WHERE pct_change NOT BETWEEN -20 AND 20

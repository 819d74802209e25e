-- uses: daily_closes, announced_events
SELECT c.ticker, price_date, close_price, coalesce(product(amount), 1) AS split_factor,
       close_price / split_factor AS adjusted_close
FROM daily_closes c
LEFT JOIN announced_events a ON kind = 'stock_splits' AND a.ticker = c.ticker AND ex_date > price_date
GROUP BY c.ticker, price_date, close_price

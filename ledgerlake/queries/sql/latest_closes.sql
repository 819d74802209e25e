-- uses: daily_closes
SELECT ticker, max(price_date) AS price_date, arg_max(close_price, price_date) AS close_price
FROM daily_closes
GROUP BY ticker

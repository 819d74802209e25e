-- uses: daily_closes
SELECT ticker, price_date, close_price, lag(close_price) OVER series AS prev_close,
       cents / lag(cents) OVER series - 1 AS daily_return
FROM daily_closes
WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
